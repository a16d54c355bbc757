"""Reading tables whose files differ, and CSV files with printed headers."""

from __future__ import annotations

from pyspark.sql import functions as F

from gridiron.plans.report import performance_report
from gridiron.sources import TABLE_SCHEMAS, read_csv_game_log, read_table
from gridiron.sources.tables import column_name


def test_a_column_that_one_file_lacks_keeps_its_other_values(spark, small, scratch):
    wr = read_table(spark, small, "wr_game_logs")
    folder = f"{scratch}/wr_game_logs.parquet"
    wr.where("season < 2006").drop("yards_after_catch").coalesce(1).write.parquet(folder)
    wr.where("season >= 2006").coalesce(1).write.mode("append").parquet(folder)
    for t in ("qb_game_logs", "rb_game_logs"):
        read_table(spark, small, t).write.parquet(f"{scratch}/{t}.parquet")
    mixed = read_table(spark, scratch, "wr_game_logs")
    assert mixed.columns == wr.columns
    assert mixed.where("yards_after_catch IS NOT NULL").count() == wr.where("yards_after_catch IS NOT NULL").count() > 0
    assert performance_report(spark, scratch).select("section", "position").distinct().count() == performance_report(spark, small).select("section", "position").distinct().count()


def test_csv_columns_are_matched_by_header(spark, small, scratch):
    """Two files with printed headers in different orders, one without a column, give the table back."""
    wr = read_table(spark, small, "wr_game_logs")
    titled = lambda df: df.select(*[F.col(c).alias(f" {c.replace('_', ' ').title()}") for c in df.columns])
    write = lambda df: df.coalesce(1).write.mode("append").options(
        header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    ).csv(f"{scratch}/wr_csv")
    write(titled(wr.where("yards_after_catch IS NOT NULL").select(*reversed(wr.columns))))
    write(titled(wr.where("yards_after_catch IS NULL").drop("yards_after_catch")))
    back = read_csv_game_log(spark, f"{scratch}/wr_csv", TABLE_SCHEMAS["wr_game_logs"])
    expected = wr.select(*[F.nullif(F.col(f.name), F.lit("")).alias(f.name) if f.dataType.simpleString() == "string" else f.name for f in wr.schema.fields])
    assert back.schema == wr.schema
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_csv_without_schema_reads_text(spark, small, scratch):
    read_table(spark, small, "rb_game_logs").write.option("header", True).csv(f"{scratch}/rb_csv")
    back = read_csv_game_log(spark, f"{scratch}/rb_csv")
    assert {f.dataType.simpleString() for f in back.schema.fields} == {"string"}


def test_column_names_from_headers():
    assert [column_name(h) for h in ("Passing Yards", " Home or Away ", "TD Passes", "ints")] == ["passing_yards", "home_or_away", "td_passes", "ints"]
