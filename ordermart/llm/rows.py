"""Keys for single rows of a table, whatever its ids are."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.session import new_workspace

# A row's place in its file, in a range of numbers that starts at a hash of the file's path.  Ranges of two files
# overlap with a probability of about 1 to 200 among a million files of 100,000 rows each.
FILE_ROW = "xxhash64(_metadata.file_path) ^ _metadata.row_index"


def with_row_keys(docs: DataFrame, stored: bool = False) -> DataFrame:
    """``row_key``, a number of its own for every row of ``docs``, and ``row``, a struct of its columns.

    With ``stored``, ``docs`` are rows as they were read from Parquet files, which are named by their places there.
    Others, whose rows may come out in another order when computed again, are first written to the shared
    scratch folder.
    """
    columns = F.struct(*docs.columns).alias("row")
    if stored:
        try:
            return docs.select(F.expr(FILE_ROW).alias("row_key"), columns)
        except AnalysisException:  # not read from files after all
            pass
    path = new_workspace(docs.sparkSession, "rows")
    docs.write.parquet(path)
    return docs.sparkSession.read.schema(docs.schema).parquet(path).select(F.expr(FILE_ROW).alias("row_key"), columns)
