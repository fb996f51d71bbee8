"""Interleave sources at target weights using proportionate-fair (Pfair) scheduling.

Each source's shuffled documents are split into blocks. For weight w, block j (zero-based) is
released at slot floor(j / w) and is due before slot ceil((j + 1) / w). Each slot is assigned to the
released block with the earliest deadline. After any t slots, each source's block count differs
from w * t by less than one (Baruah et al., 1996, "Proportionate Progress").

Non-idle slots are numbered consecutively as turns, and turns are partitioned into frames. The
backlog at each turn depends only on the release times, and determines which blocks are still
pending at the start of a frame. Frames can therefore be scheduled independently, however long a
block stays pending. The result matches that of a sequential scheduler for any number of sources.

The schedule is computed on row keys, without the document text, using only SQL functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapworks.functions.clauses import (
    PRECEDING_ROWS_FRAME,
    CUMULATIVE_FRAME,
    aliased_exprs,
    over,
)
from lapworks.llm.shuffling import BUCKETS_PER_PARTITION, with_shuffle_key, with_rank
from lapworks.operators.joins import null_safe_join
from lapworks.workspace import materialize_as_parquet

SCHEDULE_COLUMNS = (
    "weight",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
    "is_selected",
)
# Weight precision, in significant digits of the largest weight. All later arithmetic is exact.
WEIGHT_DIGITS = 15

_ROW_KEY = ("tie", "source")
_BLOCK_KEY = ("source", "block")


@dataclass(frozen=True)
class MixingConfig:
    """Block size, frame size and shuffle seed for a schedule.

    Each task schedules max(`frame_slots`, number of sources + 1) slots at a time.
    The frame size controls how the work is partitioned and does not affect the result.
    """

    block_rows: int = 1
    frame_slots: int = 3600
    seed: int = 0


def compute_tempered_weights(docs: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Compute target weights that downsample large sources without oversampling any source.

    Sources up to the mean size are weighted by their document count. A larger source that is
    k times the mean gets the weight mean * k ** `exponent`.
    """
    source_counts = docs.groupBy("source").count()
    size = F.col("count")
    mean = source_counts.agg(F.avg("count")).scalar()
    return source_counts.select(
        "source", F.least(size, mean * (size / mean) ** exponent).alias("weight")
    )


def schedule_sources(
    docs: DataFrame,
    weights: DataFrame,
    config: MixingConfig = MixingConfig(),
    content: Sequence[str] = ("text",),
) -> DataFrame:
    """Add `SCHEDULE_COLUMNS`, which describe each row's position in the mixture.

    `weights` has a `source` and a `weight` column and need not be normalised. The mixture ends
    when an exhausted source is next scheduled, so no row is reused; later rows have `is_selected`
    set to false. Rows whose source has no positive weight, or whose position would overflow a
    bigint, get no slot and are also unselected. The output `weight` is the source's normalised
    share, and `position` gives the row order. After the mixture ends, blocks are still scheduled
    within their windows, leaving some slots empty.

    Null is treated as a separate source, and weights for missing sources are ignored. Duplicate
    rows are scheduled individually. The shuffle key is derived from `doc_id` and the `content`
    columns, all of which are nullable. Existing columns in `SCHEDULE_COLUMNS` are overwritten.
    """
    keyed_docs = with_shuffle_key(docs.drop(*SCHEDULE_COLUMNS), config.seed, content)
    blocks, sentinels = _compute_block_windows(keyed_docs, weights, config)
    return _join_schedule(
        keyed_docs, _build_row_schedule(blocks, sentinels, config)
    ).select("doc.*", "place.*")


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixingConfig = MixingConfig()
) -> DataFrame:
    """Return the rows selected by `schedule_sources`, in order, with only their input columns.

    Slots beyond the end of the mixture are not computed.
    """
    keyed_docs = with_shuffle_key(docs, config.seed, ["text"])
    blocks, sentinels = _compute_block_windows(keyed_docs, weights, config)
    scheduled = _join_schedule(
        keyed_docs,
        _build_row_schedule(
            _drop_blocks_after_exhaustion(blocks, sentinels), sentinels, config
        ),
    )
    return (
        scheduled.filter("place.is_selected").orderBy("place.position").select("doc.*")
    )


def _compute_block_windows(
    keyed_docs: DataFrame, weights: DataFrame, config: MixingConfig
) -> tuple[DataFrame, DataFrame]:
    """Compute scheduling windows for each row's block and for each source's sentinel.

    A sentinel is the block just past the end of a source, and marks the source's exhaustion.
    """
    keys = materialize_as_parquet(keyed_docs.select(*_ROW_KEY, "lot"))
    sources = _compute_source_quotas(keys, weights)
    sentinels = sources.selectExpr(
        "*", f"ceil(count / {config.block_rows}) AS block"
    ).drop("count")
    ranked = with_rank(
        null_safe_join(keys, sources.drop("count"), ["source"]),
        "source",
        "lot",
        ["tie"],
    )
    blocks = ranked.selectExpr("*", f"rank div {config.block_rows} AS block").drop(
        "lot", "peers"
    )
    return materialize_as_parquet(
        _with_windows(blocks, config)
    ), materialize_as_parquet(_with_windows(sentinels, config))


def _compute_source_quotas(keys: DataFrame, weights: DataFrame) -> DataFrame:
    """Return each eligible source's row `count`, integer `quota` and the `total` of all quotas."""
    valid_weights = weights.select("source", "weight").filter(
        "weight > 0 AND weight < double('inf')"
    )
    source_weights = valid_weights.groupBy("source").agg(
        *aliased_exprs(weight="sum(double(weight))")
    )
    sources = materialize_as_parquet(
        null_safe_join(keys.groupBy("source").count(), source_weights, ["source"])
    )
    unit = sources.selectExpr(
        f"pow(10, floor(log10(max(weight))) + 1 - {WEIGHT_DIGITS})"
    ).scalar()
    quota = F.greatest(F.col("weight") / unit, F.lit(1)).cast(
        f"decimal({WEIGHT_DIGITS + 1})"
    )
    sources = sources.withColumn("quota", quota).drop("weight")
    return sources.withColumn("total", sources.agg(F.sum("quota")).scalar())


def _with_windows(blocks: DataFrame, config: MixingConfig) -> DataFrame:
    fits_bigint = f"(block + 1) / weight * {config.block_rows} < {2**62}"
    return (
        blocks.selectExpr("*", "double(quota) / double(total) AS weight")
        .selectExpr(
            "*",
            f"if({fits_bigint}, block * total div quota, NULL) AS release",
            f"if({fits_bigint}, (block + 1) * total div quota, NULL) AS next_release",
            f"if({fits_bigint}, ((block + 1) * total + quota - 1) div quota, NULL) AS deadline",
        )
        .drop("quota", "total")
    )


def _drop_blocks_after_exhaustion(blocks: DataFrame, sentinels: DataFrame) -> DataFrame:
    """Drop blocks released after at least one source is guaranteed to be exhausted."""
    return blocks.filter(F.col("release") < sentinels.agg(F.min("deadline")).scalar())


def _build_row_schedule(
    blocks: DataFrame, sentinels: DataFrame, config: MixingConfig
) -> DataFrame:
    """Return each row's key with its `SCHEDULE_COLUMNS` in a `place` struct."""
    first_rows = blocks.filter(f"rank % {config.block_rows} = 0").select(
        sentinels.columns
    )
    windows = first_rows.union(sentinels).filter("release IS NOT NULL")
    # At most one block per source carries over into a frame, so every full frame has a release.
    slots = materialize_as_parquet(
        _assign_slots(windows, max(config.frame_slots, sentinels.count() + 1))
    )
    sentinel_slots = null_safe_join(
        slots, sentinels.select(*_BLOCK_KEY), _BLOCK_KEY, "left_semi"
    )
    return (
        null_safe_join(blocks, slots, _BLOCK_KEY, "left")
        .selectExpr(
            "*", f"slot * {config.block_rows} + rank % {config.block_rows} AS position"
        )
        .withColumn("horizon", sentinel_slots.agg(F.min("slot")).scalar())
        .selectExpr("*", "(slot < horizon) IS TRUE AS is_selected")
        .select(*_ROW_KEY, F.struct(*SCHEDULE_COLUMNS).alias("place"))
    )


def _assign_slots(windows: DataFrame, frame_size: int) -> DataFrame:
    """Assign each block the `slot` of its first available turn, earliest deadline first."""
    num_partitions = int(windows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    releases = materialize_as_parquet(
        _with_backlog(_aggregate_releases(windows, num_partitions), frame_size)
    )
    # Frames are small but compute-heavy, so fix the partition count to prevent AQE coalescing.
    candidates = _explode_to_frames(windows, releases, frame_size).repartition(
        num_partitions, "frame"
    )
    assignments = f"""zip_with(waiting, {_allocate_free_turns("waiting.ready")}, (next, turn) ->
        struct(next.source AS source, next.block AS block, next.idle AS idle, turn AS turn))"""
    return (
        _compress_frame_history(candidates, frame_size)
        .groupBy("frame")
        .agg(
            *aliased_exprs(
                waiting="sort_array(collect_list((deadline, source, block, ready, idle)))"
            )
        )
        .selectExpr("frame", f"inline({assignments})")
        .filter(f"turn >= frame * {frame_size} AND turn < (frame + 1) * {frame_size}")
        .selectExpr(*_BLOCK_KEY, "turn + idle AS slot")
    )


def _aggregate_releases(windows: DataFrame, num_partitions: int) -> DataFrame:
    """Count blocks per `release`, with running totals of `earlier` blocks and `idle` slots."""
    # Log-scale buckets each hold a small fraction of any source, even with skewed weights.
    bucket = f"int(log1p(release) * {BUCKETS_PER_PARTITION * num_partitions})"
    cumulative_window = over(["bucket"], ["release"], CUMULATIVE_FRAME)
    bucketed = materialize_as_parquet(
        windows.groupBy("release")
        .count()
        .selectExpr("*", f"{bucket} AS bucket")
        .selectExpr("*", f"sum(count) {cumulative_window} - count AS earlier")
        .selectExpr("*", f"max(release - earlier) {cumulative_window} AS idle")
    )
    preceding_window = f"OVER (ORDER BY bucket {PRECEDING_ROWS_FRAME})"
    bucket_offsets = (
        bucketed.groupBy("bucket")
        .agg(*aliased_exprs(count="sum(count)", idle="max(idle)"))
        .selectExpr("*", f"coalesce(sum(count) {preceding_window}, 0) AS blocks_before")
        .selectExpr(
            "bucket",
            "blocks_before",
            f"max(idle - blocks_before) {preceding_window} AS idle_before",
        )
    )
    return bucketed.join(bucket_offsets, "bucket").selectExpr(
        "release",
        "count",
        "blocks_before + earlier AS earlier",
        "greatest(idle - blocks_before, idle_before) AS idle",
    )


def _with_backlog(releases: DataFrame, frame_size: int) -> DataFrame:
    """Add each release's `ready` turn, its `frame` and the `backlog` of blocks already pending.

    Also add `room`, the minimum backlog after the release, up to the end of the frame.
    """
    min_later_backlog = (
        f"min(backlog) {over(['frame'], ['ready DESC'], PRECEDING_ROWS_FRAME)}"
    )
    end_backlog = f"max(earlier + count) {over(['frame'])} - (frame + 1) * {frame_size}"
    return (
        releases.selectExpr("*", "release - idle AS ready")
        .selectExpr(
            "*", f"ready div {frame_size} AS frame", "earlier - ready AS backlog"
        )
        .selectExpr("*", f"least({min_later_backlog}, {end_backlog}) AS room")
    )


def _explode_to_frames(
    windows: DataFrame, releases: DataFrame, frame_size: int
) -> DataFrame:
    """Explode each block into one row per candidate `frame`, up to its source's next release.

    After the block's first frame, `room` is the minimum backlog from its release to that frame.
    """
    last_frames = releases.selectExpr("release AS next_release", "frame AS last_frame")
    final_frame = releases.selectExpr(f"(sum(count) - 1) div {frame_size}").scalar()
    frame_backlogs = releases.groupBy("frame").agg(
        *aliased_exprs(least_backlog="min(least(backlog, room))")
    )
    later_frame_backlog = f"if(frame > ready div {frame_size}, least_backlog, NULL)"
    min_backlog = f"least(room, min({later_frame_backlog}) {over(_BLOCK_KEY, ['frame'], PRECEDING_ROWS_FRAME)})"
    return (
        null_safe_join(
            null_safe_join(windows, releases, ["release"]),
            last_frames,
            ["next_release"],
            "left",
        )
        .withColumn("last_frame", F.coalesce("last_frame", final_frame))
        .withColumn("frame", F.explode(F.sequence("frame", "last_frame")))
        .join(frame_backlogs, "frame", "left")
        .selectExpr(
            "frame", *_BLOCK_KEY, "deadline", "ready", "idle", f"{min_backlog} AS room"
        )
    )


def _compress_frame_history(candidates: DataFrame, frame_size: int) -> DataFrame:
    """Compress each frame's history to the turns assigned to its own candidate blocks.

    Of the blocks released up to a given block, all but `room` have been scheduled. Marking the
    next block `ready` after that many replayed turns leaves the same blocks pending at the start
    of the frame.
    """
    frame_start = f"frame * {frame_size}"
    order_by = ["ready", *_BLOCK_KEY]
    served_count = f"if(ready < {frame_start}, greatest(row_number() {over(['frame'], order_by)} - room, 0), 0)"
    served_before = (
        f"coalesce(max(served) {over(['frame'], order_by, PRECEDING_ROWS_FRAME)}, 0)"
    )
    ready_turn = f"if(ready < {frame_start}, {frame_start} - max(served) {over(['frame'])} + {served_before}, ready)"
    return candidates.selectExpr("*", f"{served_count} AS served").withColumn(
        "ready", F.expr(ready_turn)
    )


def _allocate_free_turns(ready_turns: str) -> str:
    """Build SQL that allocates the first free turn at or after each of `ready_turns`, in order.

    Updating an array copies it, so free turns are stored in pages and results in small chunks.
    """
    first_turn = f"array_min({ready_turns})"
    count = f"size({ready_turns})"
    page_size = f"int(sqrt({count})) + 1"
    # No turn is skipped while a block is pending, so the allocated turns are contiguous.
    pages = f"""transform(sequence({first_turn}, {first_turn} + {count}, {page_size}),
        base -> sequence(base, base + {page_size} - 1))"""
    page = "filter(state.free, page -> try_element_at(page, -1) >= ready)[0]"
    page_index = "int((turn - old.first) div old.width)"
    is_chunk_full = "size(old.run) = 32"
    updated_pages = f"""concat(slice(old.free, 1, {page_index}), array(array_remove(old.free[{page_index}], turn)),
        slice(old.free, {page_index} + 2, size(old.free)))"""
    return f"""aggregate(
        {ready_turns},
        named_struct('first', {first_turn}, 'width', {page_size}, 'free', {pages},
            'runs', array_repeat(array(0L), 0), 'run', array_repeat(0L, 0)),
        (state, ready) -> aggregate(
            array(filter({page}, turn -> turn >= ready)[0]),
            state,
            (old, turn) -> named_struct('first', old.first, 'width', old.width, 'free', {updated_pages},
                'runs', if({is_chunk_full}, concat(old.runs, array(old.run)), old.runs),
                'run', if({is_chunk_full}, array(turn), array_append(old.run, turn)))),
        state -> concat(flatten(state.runs), state.run))"""


def _join_schedule(keyed_docs: DataFrame, schedule: DataFrame) -> DataFrame:
    """Join each `doc` to its `place` in one shuffle, matching duplicates one-to-one in order."""
    duplicate_number = (
        f"row_number() {over([*_ROW_KEY, 'doc IS NULL'], ['place.position'])}"
    )
    return (
        keyed_docs.unionByName(schedule, allowMissingColumns=True)
        .repartition(*_ROW_KEY)
        .selectExpr("*", f"{duplicate_number} AS copy")
        .selectExpr("doc", f"first(place, true) {over([*_ROW_KEY, 'copy'])} AS place")
        .filter("doc IS NOT NULL")
    )
