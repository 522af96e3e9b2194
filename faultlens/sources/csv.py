"""CSV with a header line. Text is written and read exactly: no trimming, and empty text
stays distinct from null."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_EXACT = {
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType | str | None = None, multi_line: bool = True
) -> DataFrame:
    """Rows of every CSV file under ``path``; all columns are text unless ``schema`` is given.

    With ``multi_line`` text may hold line breaks, and each file is read by one
    task. Turn it off to split large single files whose text has none.
    """
    # Quoted empty text ("") stays empty text; an unquoted empty field is null.
    reader = spark.read.options(**_EXACT).option("multiLine", multi_line).option("nullValue", "\u0000")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "overwrite") -> None:
    """Write ``df`` as CSV files that each start with a header; overwrite by default.

    ``single_file`` funnels the output through one task; use it only for
    tables known to be small, such as reports.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).options(**_EXACT).option("dateFormat", "yyyy-MM-dd").csv(path)
