"""Jobs that prepare text corpora for language-model training.

Each module holds one operator with a general interface and a small job function of
(spark, tables_dir) that runs it over the ``documents`` table. Nothing else in the
library imports this package.
"""
