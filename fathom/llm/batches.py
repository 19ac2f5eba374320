"""Passes over document texts in Arrow batches, and tables kept between steps."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from fathom.session import work_dir
from fathom.sources.tables import table_path


def read_documents(spark: SparkSession, root: str, name: str = "documents") -> DataFrame:
    """The table `name` under the folder `root`."""
    return spark.read.parquet(table_path(root, name))


def map_texts(docs: DataFrame, make, schema: str, keep=("doc_id",), rows: int = 256) -> DataFrame:
    """Compute new columns from whole texts; one output row per input row.

    `make()` runs once per task and returns a function from a list of texts (UTF-8 bytes,
    null as empty) to a dict of column lists that match `schema`. The columns in `keep` pass
    through. At most `rows` texts are decoded at a time, so long documents stay affordable."""
    kept = [docs.schema[c] for c in keep]
    out = T.StructType([*kept, *T.StructType.fromDDL(schema)])
    arrow = to_arrow_schema(out)
    names = T.StructType.fromDDL(schema).names

    def run(batches):
        compute = make()
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                texts = [t or b"" for t in part.column(len(keep)).cast(pa.binary()).to_pylist()]
                new = compute(texts)
                columns = [part.column(i).cast(arrow.field(i).type) for i in range(len(keep))]
                columns += [pa.array(new[n], type=arrow.field(n).type) for n in names]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return docs.select(*keep, "text").mapInArrow(run, out)


def packed(docs: DataFrame) -> DataFrame:
    """(row, text): all columns but `text` in one struct, so that none can clash with a new column."""
    others = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns) if c != "text"]
    return docs.select(F.struct(F.col("text").isNull().alias("no_text"), *others).alias("row"), "text")


def unpacked(rows: DataFrame, new_text: str, columns: list[str]) -> DataFrame:
    """The rows of `packed` with their former columns and the text in column `new_text`; null texts
    stay null, and `n_chars`, where present, is recounted."""
    text = F.when(~F.col("row.no_text"), F.col(new_text))
    new = {"text": text, "n_chars": F.coalesce(F.length(text), F.lit(0)).cast("long")}
    return rows.select(*[(new[c] if c in new else F.col(f"row.c{i}")).alias(c) for i, c in enumerate(columns)])


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to the session's shared work folder and return the table read back, so
    later steps neither recompute it nor depend on the executors that made it."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in `folder` (default: the folder TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Remembered(dict):
    """Results of `compute(key)` for recently used keys: a dict that fills itself.

    When `limit` keys are held, the older half generation is given up, so memory stays bounded
    while frequent keys survive."""

    def __init__(self, compute, limit: int = 250_000):
        super().__init__()
        self.compute, self.limit, self.older = compute, limit, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value
