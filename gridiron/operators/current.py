"""Current rows: one row per game, the latest scrape winning.

The scrape repeats about one row in a hundred byte for byte, and re-scrapes
some games later with a corrected yard value.  A game is identified by
``GAME_KEY`` (NULL matches NULL); its current row is the one with the latest
``loaded_at``.

The reduction is one aggregation on the game key: the maximum of a struct
whose first field is ``loaded_at``.  It is combined map-side, so byte-identical
copies collapse before anything is shuffled (even if one row were copied a
billion times), and the shuffle is spread over games, not players, so a
player or name with a huge share of the rows does not make a hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridiron.sources.schemas import GAME_KEY


def current_rows(
    df: DataFrame, columns: list[str] | None = None, key: list[str] = GAME_KEY, order: str = "loaded_at"
) -> DataFrame:
    """The latest row of each game; exact repeats collapse to one row.

    ``columns`` are the columns the caller needs besides the key; only they
    are read, so the scan stays pruned.  When two different rows of a game
    share the latest ``loaded_at``, those columns break the tie (struct
    order: non-NULL values above NULL), so the choice is the same on every
    run and on every recomputation of a lost task; rows tied on all of them
    are interchangeable for the caller.  Columns keep the input order.
    """
    if columns is not None:
        df = df.select(*dict.fromkeys([*key, order, *[c for c in columns if c in df.columns]]))
    rest = [order, *[c for c in df.columns if c not in key and c != order]]
    latest = F.max(F.struct(*[F.col(c) for c in rest])).alias("_latest")
    reduced = df.groupBy(*key).agg(latest)
    return reduced.select(*[F.col(c) if c in key else F.col(f"_latest.{c}").alias(c) for c in df.columns])


def distinct_versions(df: DataFrame) -> DataFrame:
    """Distinct rows; copies collapse map-side before the shuffle."""
    return df.dropDuplicates()
