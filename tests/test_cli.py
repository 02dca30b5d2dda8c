import os
import tempfile

import pytest

from pagewright.__main__ import main


def test_cli_writes_a_query_result(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "top")
    main(["frequency.top_words", sf001, out])
    got = spark.read.parquet(out)
    assert got.columns == ["corpus", "rank", "word", "frequency"] and got.count() > 0


def test_cli_needs_a_target(sf001):
    with pytest.raises(SystemExit):
        main(["frequency.top_words", sf001])
