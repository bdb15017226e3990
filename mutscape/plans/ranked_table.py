"""A persistent table of globally ranked scores that daily batches update in part.

The table is cut into ranges of the rank order, each with its number of rows. A row stores only its
place within its range, so its rank is that place plus the rows of all ranges before. A batch rewrites
the ranges in which scores appear, vanish or change; all others stay as they are and merely shift.

A row of a rewritten range also tells where its variant stood before, so what a batch moved is known
without comparing two versions.

A version of the table is a short list of its ranges and where each is stored. It is recorded last, so
a batch is applied or it isn't, and the version before stays readable.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mutscape.functions.columns import score_sort_key
from mutscape.operators.ordering import global_row_number
from mutscape.operators.ranking import SCORE_COLS, order_low
from mutscape.plans.queries import proteins_of, table
from mutscape.plans.score_table import name_batches
from mutscape.session import materialize, new_scratch_path
from mutscape.sources.scores import SCORE_COLUMNS, VARIANT_KEY, latest_per_variant, valid_rows
from mutscape.store import add_part, record_part, recorded_notes, recorded_parts

#: A range with more than twice as many rows is cut into ranges of about this many.
RANGE_ROWS = 1 << 20

KEY = "struct<score:double,protein_ord:bigint,position:int,mut_aa:string>"
ROW = (
    "protein_id string, position int, wt_aa string, mut_aa string, mutation string, saprot_score double, run_id string, "
    "scored_at timestamp_ntz, received_at timestamp_ntz, file_name string, line_no bigint, protein_ord bigint, place bigint, range int, "
    "old_place bigint, old_range int"
)
COLUMNS = [field.split()[0] for field in ROW.split(", ")]
PLACES = ["place", "range", "old_place", "old_range"]
WINS_BY = ["scored_at", "received_at", "file_name", "line_no", "saprot_score"]


def _order_key() -> Column:
    return F.struct(score_sort_key("saprot_score").alias("score"), "protein_ord", "position", "mut_aa")


def _rank(ranges: list[dict], number: str, place: str) -> Column:
    """The rank of a place within one of these ranges; NULL for other ranges."""
    before, total = [], 0
    for r in ranges:
        before += [F.lit(r["range"]), F.lit(total).cast("long")]
        total += r["rows"]
    return F.create_map(*before)[F.col(number)] + F.col(place) if before else F.lit(None).cast("long")


class RankedTable:
    """The table in a folder. ``range_rows`` sets how finely it is cut."""

    def __init__(self, spark: SparkSession, folder: str, range_rows: int = RANGE_ROWS):
        self.spark, self.folder, self.range_rows = spark, folder, range_rows

    def _versions(self) -> list[dict]:
        """All versions, oldest first: their ``ranges`` (range, rows, first, part) and ``batches``."""
        notes = recorded_notes(self.spark, f"{self.folder}/versions")
        return [json.loads(notes[name]) for name in sorted(notes)]

    def batches(self) -> set[str]:
        """The names of all batches applied so far."""
        versions = self._versions()
        return set(versions[-1]["batches"]) if versions else set()

    def _rows(self, ranges: list[dict]) -> DataFrame:
        """Stored rows of some ranges."""
        parts = recorded_parts(self.spark, self.folder)
        if not ranges:
            return self.spark.createDataFrame([], ROW)
        paths = sorted({parts[r["part"]] for r in ranges})
        stored = self.spark.read.schema(ROW).parquet(*paths)
        return stored.where(F.col("range").isin([r["range"] for r in ranges]))

    def ranks(self) -> DataFrame:
        """All current scores with ``saprot_rank``, and ``previous_rank`` of the version before."""
        before, now = [[], [], *(v["ranges"] for v in self._versions())][-2:]
        # A range of both versions was not rewritten, so its rows kept their places.
        previous = F.coalesce(_rank(before, "range", "place"), _rank(before, "old_range", "old_place"))
        return self._rows(now).select(*SCORE_COLS, _rank(now, "range", "place").alias("saprot_rank"), previous.alias("previous_rank"))

    def apply(self, valid: DataFrame, names: list[str]) -> None:
        """Merge the valid rows of some batches (with their protein_ord) into a new version."""
        versions = self._versions()
        ranges = versions[-1]["ranges"] if versions else []
        applied = [*(versions[-1]["batches"] if versions else []), *names]
        columns = [c for c in COLUMNS if c not in PLACES]
        delivered = latest_per_variant(valid, extra_keys=("protein_ord",)).select(*columns)
        batch = materialize(delivered, "ranked-batch")

        if ranges:
            held = self._rows(ranges).select(*VARIANT_KEY, F.struct(*WINS_BY).alias("held"), F.col("place").alias("old_place"), F.col("range").alias("old_range"))
            held = held.join(batch.select(*VARIANT_KEY), VARIANT_KEY, "left_semi")
            winners = batch.join(held, VARIANT_KEY, "left").where(F.col("held").isNull() | (F.struct(*WINS_BY) > F.col("held"))).drop("held")
            bounds = F.array(*[F.from_json(F.lit(r["first"]), KEY) for r in ranges[1:]]).cast(f"array<{KEY}>")
            numbers = F.array(*[F.lit(r["range"]) for r in ranges])
            target = F.get(numbers, F.size(F.filter(bounds, lambda first: first <= _order_key())))
            moved = materialize(winners.withColumn("range", target), "moved-scores")
        else:
            moved = batch.withColumns({"old_place": F.lit(None).cast("long"), "old_range": F.lit(None).cast("int"), "range": F.lit(-1)})
        touched = {r[0] for r in moved.select(F.explode(F.array("old_range", "range"))).distinct().collect()} - {None}
        if touched:
            ranges = self._rewrite(ranges, touched, moved, columns)
        record_part(self.spark, f"{self.folder}/versions", f"{len(versions):09d}", f"{len(versions):09d}", json.dumps({"ranges": ranges, "batches": applied}))

    def _rewrite(self, ranges: list[dict], touched: set[int], moved: DataFrame, columns: list[str]) -> list[dict]:
        """Store the touched ranges anew with their changes, and return the list of all ranges."""
        rows = moved.select(*columns, "range", "old_place", "old_range")
        if ranges:
            old = self._rows([r for r in ranges if r["range"] in touched])
            kept = old.join(moved.select(*VARIANT_KEY), VARIANT_KEY, "left_anti")
            rows = rows.union(kept.select(*columns, "range", "place", "range"))
        # Ranges follow one another in this order, so one numbering serves all of them.
        numbered = global_row_number(rows, order_low(), "number", name="rewritten-ranges")
        sizes = {r["range"]: r for r in numbered.groupBy("range").agg(F.count("*").alias("rows"), F.min("number").alias("start")).collect()}
        following = max((r["range"] for r in ranges), default=-1) + 1
        pieces, start, new = {}, [], {}
        for number in sorted(sizes):
            size = sizes[number]["rows"]
            pieces[number] = max(1, round(size / self.range_rows)) if size > 2 * self.range_rows else 1
            start += [F.lit(number), F.struct(F.lit(sizes[number]["start"]).alias("start"), F.lit(size).alias("rows"), F.lit(pieces[number]).alias("pieces"), F.lit(following).alias("first"))]
            new[number] = range(following, following + pieces[number])
            following += pieces[number]
        at = F.create_map(*start)[F.col("range")]
        # Piece p holds the places from ceil(p * rows / pieces) on.
        local = F.col("number") - at["start"]
        piece = F.floor(local * at["pieces"] / at["rows"])
        begins = F.ceil(piece * at["rows"] / at["pieces"])
        placed = numbered.withColumn("place", (local - begins + 1).cast("long")).withColumn("range", (at["first"] + piece).cast("int"))
        name = f"ranges from {min(r.start for r in new.values())}"
        stored = add_part(placed.select(*COLUMNS), self.folder, name)
        found = {r["range"]: r for r in stored.groupBy("range").agg(F.count("*").alias("rows"), F.to_json(F.min(_order_key())).alias("first")).collect()}
        listed = []
        for r in ranges or [{"range": -1}]:
            if r["range"] not in touched:
                listed.append(r)
            else:
                listed += [{"range": n, "rows": found[n]["rows"], "first": found[n]["first"], "part": name} for n in new.get(r["range"], []) if n in found]
        return listed


def merge_ranked(score_rows: DataFrame, proteins: DataFrame, folder: str, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Apply all new or changed days of ``score_rows`` and return the ranks with ``previous_rank``.

    The latest day is applied by itself, so that the table can tell what it moved; a backlog of
    earlier days is applied in one step. Days that are applied already change nothing. Ranks break
    ties by ``proteins``' order: begin a new folder when that changes.
    """
    ranked = RankedTable(score_rows.sparkSession, folder, range_rows)
    dated, names = name_batches(score_rows, ranked.batches())
    days = sorted(names)
    for step in (days[:-1], days[-1:]):
        if step:
            rows = valid_rows(dated.where(F.col("day").isin(step)).select(*SCORE_COLUMNS), proteins)
            ranked.apply(rows.join(proteins.select("protein_id", "protein_ord"), "protein_id"), [names[day] for day in step])
    return ranked.ranks()


def maintained_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks of all current scores after the latest daily batch, and before it."""
    folder = new_scratch_path(spark, "ranked-table")
    return merge_ranked(table(spark, tables_dir, "score_rows"), proteins_of(spark, tables_dir), folder)
