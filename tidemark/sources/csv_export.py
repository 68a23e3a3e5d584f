"""CSV exports as users have them: a header, any columns, file order.

A quoted cell can hold line breaks, so where a row begins depends on all quotes
before it.  Reading such a file in one task would be simple but slow.  Here it is
read in splits: each split counts its quotes, the parity is carried from split to
split, and then every line knows whether it begins inside a cell.  The same carry
gives each row its place in the file, however it is split.
"""

from __future__ import annotations

import csv
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.config import fresh_dir
from tidemark.functions.json_codec import DECIMAL_TEXT, finite_double

# Numbers that are not finite, as programs write them.
NOT_FINITE_TEXT = r"(?i)^[+-]?(nan|inf|infinity)$"


@dataclass
class Export:
    """An export's rows, with their ``place`` from 0 and all cells as text.

    ``columns`` maps header names to the names of the cells in ``rows``.
    """

    rows: DataFrame
    columns: dict[str, str]

    def require(self, *names: str) -> None:
        if missing := [n for n in names if n not in self.columns]:
            raise ValueError(f"the export has no column {', '.join(missing)}; it has {', '.join(self.columns)}")

    def number(self, name: str) -> Column:
        """A cell as a double; null when it is empty or no number."""
        text = F.trim(self.columns[name])
        return F.when(text.rlike(DECIMAL_TEXT) | text.rlike(NOT_FINITE_TEXT), text.try_cast("double"))

    def flag(self, name: str) -> Column:
        """A true/false cell as 1 or 0; null when it is neither."""
        text = F.lower(F.trim(self.columns[name]))
        return F.when(text == "true", F.lit(1.0)).when(text == "false", F.lit(0.0))

    def features(self, exclude: str, flags: bool) -> dict[str, Column]:
        """The columns to learn from, but for ``exclude``, as doubles.

        A column is numeric if all of its cells that are not empty are numbers, NaN
        and infinities included, and one is finite.  ``flags`` adds the columns that
        hold only true and false.
        """
        names = [n for n in self.columns if n != exclude]

        def counts(n):
            filled = F.count(F.when(F.trim(self.columns[n]) != "", 1))
            number, flag = self.number(n), self.flag(n)
            return F.array(filled, F.count(number), F.count(F.when(finite_double(number), 1)), F.count(flag))

        found = self.rows.agg(*[counts(n).alias(f"n{i}") for i, n in enumerate(names)]).first() if names else ()
        kept = {}
        for name, (filled, numbers, finite, true_or_false) in zip(names, found):
            if filled == numbers and finite:
                kept[name] = self.number(name)
            elif flags and filled and filled == true_or_false:
                kept[name] = self.flag(name)
        return kept


def _numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Each line that is part of a row: ``place`` (below 0 in headers), ``block``,
    ``line``, ``value`` and whether it is the whole row."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),  # rises within a split
        F.regexp_count("value", F.lit('"')).alias("quotes"),
    )
    split = ["file", "block"]
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    open_before = lines.groupBy(*split).agg(F.sum("quotes").alias("n")).select(*split, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("carry"))
    inside = Window.partitionBy(*split).orderBy("line").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = lines.join(open_before, split).withColumn("_quotes", F.col("carry") + F.sum("quotes").over(inside))
    begins = (F.col("_quotes") - F.col("quotes")) % 2 == 0
    so_far = so_far.withColumn("begins", begins).where(~(begins & F.col("value").isin("", "\r")))
    so_far = so_far.withColumn("rows", F.count(F.when(F.col("begins"), 1)).over(inside))

    # One row per split of the file, so one task can order them.
    ordered = Window.orderBy("file", "block")
    totals = so_far.groupBy(*split).agg(F.max("rows").alias("n"))
    before = F.coalesce(F.sum("n").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # Each file begins with a header, which has no place.
    totals = totals.select(*split, before.alias("before"), F.dense_rank().over(Window.orderBy("file")).alias("headers"))
    header = (F.col("block") == 0) & (F.col("rows") == 1)
    place = F.col("before") - F.col("headers") + F.col("rows") - 1
    return so_far.join(totals, split).select(
        "file",
        F.when(header, F.lit(-1)).otherwise(place).alias("place"),
        "block",
        "line",
        "value",
        (F.col("begins") & (F.col("_quotes") % 2 == 0)).alias("whole"),
    )


def read_export(spark: SparkSession, path: str) -> Export:
    """Read a headed CSV file, or a folder of them in the order of their names.

    Cells are quoted as in RFC 4180: with ``"``, doubled inside.  Blank lines
    between rows do not count.  The cells are written once to a Parquet table under
    the session's shared folder, which later passes read by column.
    """
    lines = _numbered_lines(spark, path)
    parts = F.sort_array(F.collect_list(F.struct("block", "line", "value")))
    broken = lines.where("not whole").groupBy("file", "place").agg(F.concat_ws("\n", parts["value"]).alias("text"))
    rows = lines.where("whole").select("file", "place", F.col("value").alias("text")).unionByName(broken)
    rows = rows.select("place", F.regexp_replace("text", "\r$", "").alias("text"))

    headers = [r["text"].removeprefix("\ufeff") for r in rows.where("place < 0").select("text").distinct().limit(2).collect()]
    if len(headers) != 1:
        raise ValueError(f"{path} has " + ("parts with different headers" if headers else "no header"))
    names = next(csv.reader(headers[0].splitlines(keepends=True)))
    if len(set(names)) < len(names):
        raise ValueError(f"{path} repeats a column name: {', '.join(names)}")
    cells = [f"c{i}" for i in range(len(names))]
    schema = ", ".join(f"{c} string" for c in cells)
    parsed = rows.where("place >= 0").select("place", F.from_csv("text", schema, {"escape": '"'}).alias("cells"))
    table = fresh_dir(spark, "csv-export")
    parsed.select("place", "cells.*").write.parquet(table)
    return Export(spark.read.parquet(table), dict(zip(names, cells)))
