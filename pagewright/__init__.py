"""pagewright: document and text analytics as Spark DataFrame jobs.

The package is a set of plain functions, ``Column -> Column`` or
``DataFrame -> DataFrame``, grouped by domain:

* ``functions`` -- column expressions (cleaning, ids, paths, vectors, phones);
* ``sources``   -- table, file and blob readers and writers;
* ``operators`` -- relational building blocks (counts, chunks, joins, search);
* ``plans``     -- whole queries over a folder of tables, ``f(spark, tables_dir)``;
* ``streaming`` -- the incremental forms of the intake and counting jobs.

Nothing here creates a session or runs an action at import time.
"""

__version__ = "0.1.0"
