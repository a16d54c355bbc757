"""Alerts for games far outside a player's own form, while game rows arrive."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.functions.numbers import stat_int
from gridiron.plans.storage import run_folder
from gridiron.sources.schemas import GAME_KEY, YARD_COLUMN
from gridiron.streaming.io import batch_partition_sink, run_to_end, stream_table

#: Other games a player needs before any is judged, and deviations from their mean that make an alert.
LEAST_GAMES, DEVIATIONS = 8, 3

_GAME = "season int, season_type string, week int, game_date date"
_GAMES = "table_name string, player_id long, game string, loaded long, yards int"
_FOUND = "table_name string, player_id long, game string, loaded long, yards int, prior_games long, prior_mean double, prior_deviation double"
_FOUND_NAMES = [field.split()[0] for field in _FOUND.split(", ")]
_FOUND_TYPES = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.float64(), pa.float64()]
_ALERTS = f"table_name string, player_id long, {_GAME}, loaded_at timestamp, yards int, prior_games long, prior_mean double, prior_deviation double"


def unusual_games(versions: list[tuple[int, str, int]]) -> Iterator[tuple[int, str, int, int, float, float]]:
    """Of one player's ``(loaded, game, yards)``: those far from the other games loaded earlier, with their form.

    Each other game counts by its latest earlier version.  Sums are whole
    numbers, so neither order nor rounding decides about an alert.
    """
    latest: dict[str, int] = {}
    total = squares = 0
    for _, together in groupby(sorted(versions), key=lambda v: v[0]):
        together = list(together)
        for loaded, game, yards in together:
            own = latest.get(game)
            n, s, q = (len(latest), total, squares) if own is None else (len(latest) - 1, total - own, squares - own * own)
            spread = n * q - s * s  # n (n - 1) times the variance
            if n >= LEAST_GAMES and (n * yards - s) ** 2 * (n - 1) > DEVIATIONS**2 * n * spread:
                yield loaded, game, yards, n, s / n, (spread / (n * (n - 1))) ** 0.5
        for _, game, yards in together:
            own = latest.get(game, 0)
            total, squares = total + yards - own, squares + yards * yards - own * own
            latest[game] = yards


def judged(batch_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Report the unusual games that arrived with batch ``batch_id``; rows come sorted by table and player."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
        alerts = ((*player, *found) for player, own in groupby(rows, key=itemgetter(0, 1)) for found in _new_alerts(own, batch_id))
        while some := list(islice(alerts, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), _FOUND_TYPES)], names=_FOUND_NAMES)

    return run


def _new_alerts(rows: Iterator[tuple], batch_id: int) -> Iterator[tuple]:
    """One player's unusual games among those that no batch before ``batch_id`` held."""
    first: dict[tuple[int, str], tuple[int, int]] = {}
    for _, _, game, loaded, yards, batch in rows:
        first[loaded, game] = min((batch, yards), first.get((loaded, game), (batch, yards)))
    versions = [(*at, yards) for at, (_, yards) in first.items()]
    return ((game, loaded, *rest) for loaded, game, *rest in unusual_games(versions) if first[loaded, game][0] == batch_id)


def live_form_alerts(spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Watch the game logs arrive and report each game over three deviations from the player's other games so far.

    Every batch's games are kept in ``<out>/games``, so each player's form
    outlasts restarts: one career, a few hundred rows at most.  A batch reads
    back the earlier games of its own players only.  Rows that arrive again
    are known there and raise no second alert.  Rows are expected
    in ``loaded_at`` order; one that comes late is judged by what was loaded
    before it, but alerts already given are not taken back.
    """
    base = run_folder(spark, "live_form_alerts", out)

    def one(table: str) -> DataFrame:
        rows = stream_table(spark, root, table, max_files_per_trigger).where("games_played = 1")
        return rows.select(
            F.lit(table).alias("table_name"), "player_id", F.to_json(F.struct(*GAME_KEY[1:])).alias("game"),
            F.unix_micros("loaded_at").alias("loaded"), stat_int(YARD_COLUMN[table]).alias("yards"),
        ).where("yards IS NOT NULL AND loaded IS NOT NULL")

    rows = reduce(DataFrame.unionByName, map(one, YARD_COLUMN))

    def judge(new: DataFrame, batch_id: int) -> None:
        new.write.mode("overwrite").parquet(f"{base}/games/batch={batch_id}")
        games = spark.read.schema(f"{_GAMES}, batch int").parquet(f"{base}/games")
        arrived, earlier = games.where(F.col("batch") == batch_id), games.where(F.col("batch") < batch_id)
        if batch_id:
            players = arrived.select(F.col("table_name").alias("_table"), F.col("player_id").alias("_player")).distinct()
            earlier = earlier.join(players, F.expr("table_name = _table AND player_id <=> _player"), "left_semi")
            arrived = arrived.union(earlier)
        player = ["table_name", "player_id"]
        found = arrived.repartition(*player).sortWithinPartitions(*player).mapInArrow(judged(batch_id), _FOUND)
        alerts = found.withColumn("game", F.from_json("game", _GAME)).select(
            *player, "game.*", F.timestamp_micros("loaded").alias("loaded_at"), "yards", "prior_games", "prior_mean", "prior_deviation"
        )
        write_alerts(alerts, batch_id)

    write_alerts = batch_partition_sink(f"{base}/alerts")
    query = (
        rows.writeStream.foreachBatch(judge)
        .option("checkpointLocation", f"{base}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return spark.read.schema(_ALERTS).parquet(f"{base}/alerts").drop("batch")
