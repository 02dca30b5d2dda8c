"""Preparing text for language-model training: cleaning, deduplication,
decontamination, labelling, mixing, tokenising and sharding.

Each module holds one operator with its general interface; ``queries`` applies
the operators to whole tables and returns one compact row per input row.
"""
