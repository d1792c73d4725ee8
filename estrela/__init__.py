"""estrela: a star-schema warehouse built with Spark DataFrames.

Raw zipped CSV extracts become all-text bronze tables, cleaned and
deduplicated silver dimensions and facts, and published gold tables that
analysts query with SQL.  The road-accident warehouse in ``estrela.plans``
is the worked example; the operators in ``estrela.operators`` know no
domain column names.
"""

__version__ = "0.1.0"
