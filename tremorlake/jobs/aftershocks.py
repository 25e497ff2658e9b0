"""Declustering: separate main shocks from the aftershocks that would inflate event counts.

Each earthquake has a distance and time window that grows with its magnitude (Gardner and Knopoff,
1974). An event's parent is the strongest earlier earthquake whose window contains it.

Each integer magnitude has its own space-time grid, with cells sized to its windows. An event is a
candidate parent in the few cells that its window overlaps, and looks up its own parent in the cell
that contains it on each grid. It is first joined to only the strongest candidates per cell, which
resolves nearly all of a dense swarm, and to the rest only if one of them could be a better match.

A parent on a coarser grid outranks all those on finer grids. The grids are therefore searched in
passes, coarsest first, and each pass shuffles only the unmatched events and nearby candidates.

Events are ranked in order of parent preference. The best parent is then the minimum rank, which a
task aggregates per child as it streams the joined pairs, without sorting or spilling them. That
rank is carried on the event's row, which avoids a join back to the catalogue by event.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    try_subtract,
    when,
    xxhash64,
)

from tremorlake.functions.geometry import (
    EARTH_RADIUS_KM,
    great_circle_km,
    to_unit_sphere,
)
from tremorlake.functions.times import SECONDS_PER_DAY
from tremorlake.operators.chains import chain_ends
from tremorlake.operators.joins import lookup_join
from tremorlake.operators.keyed import filter_not_null
from tremorlake.operators.ranking import top_k_per_group
from tremorlake.plans.earthquakes import get_located_earthquakes
from tremorlake.sources.inputs import QUAKE_REPORTS
from tremorlake.sources.warehouse import FolderSpec, Warehouse

DECLUSTERED = FolderSpec("declustered_catalog", QUAKE_REPORTS.schema)
# Number of candidate parents per cell to try first. Doesn't affect the result.
TOP_CANDIDATES = 16
# Roughly how many of the strongest events are first-pass candidates. Doesn't affect the result.
FIRST_PASS_EVENTS = 25_000

# Grid levels are clamped to this range. At the upper bound, a window covers all places and times.
_GRIDS = (0, 300)
_CELL_KEY = ["grid", "x", "y", "z", "slot"]
_MEASURES = ["mag", "time_ms", "latitude", "longitude"]
# A candidate's rank must be less than this for it to become the child's best parent.
_RANK_TO_BEAT_SQL = "coalesce(best, rank)"
# Grids are added to a pass until the total number of events searched grows by this factor.
_PASS_GROWTH_FACTOR = 16
# Maximum size, in 64-bit words, of the broadcast bitmap of cells that contain a child.
_BITMAP_WORDS = 2**19


def reach_km(mag: Column) -> Column:
    """Return the radius of an earthquake's aftershock window, in kilometres."""
    return F.pow(10, 0.1238 * mag + 0.983)


def reach_ms(mag: Column) -> Column:
    """Return the duration of an earthquake's aftershock window, in milliseconds."""
    log_days = when(mag >= 6.5, 0.032 * mag + 2.7389).otherwise(0.5409 * mag - 0.547)
    return least(F.pow(10, log_days) * SECONDS_PER_DAY * 1000, lit(2.0**64))


def _window_extents(mag: Column) -> dict[str, tuple[Column, Column, Column]]:
    """Map each grid axis to an event's coordinate and its window's extent before and after it."""
    radius = least(reach_km(mag) / EARTH_RADIUS_KM, lit(2.0)) + 1e-9
    extents = {
        axis: (coordinate, radius, radius)
        for axis, coordinate in to_unit_sphere().items()
    }
    return extents | {"slot": (col("time_ms"), lit(0), reach_ms(mag) + 1)}


def _cell_sizes(grid: str = "grid") -> dict[str, Column]:
    return {
        axis: before + after
        for axis, (_, before, after) in _window_extents(col(grid)).items()
    }


def _explode_parent_cells(events: DataFrame) -> DataFrame:
    """Explode each event into one row per cell of its own grid that its window overlaps."""
    sizes = _cell_sizes()
    for axis, (pos, before, after) in _window_extents(col("mag")).items():
        cells = sequence(
            floor((pos - before) / sizes[axis]), floor((pos + after) / sizes[axis])
        )
        events = events.withColumn(axis, explode(cells))
    parent = struct("rank", "event_id", *_MEASURES).alias("parent")
    return events.select(xxhash64(*_CELL_KEY).alias("cell"), parent)


def _assign_child_cells(events: DataFrame, grids: Sequence[int]) -> DataFrame:
    """Assign each event to its containing cell on each given grid at least as coarse as its own."""
    levels = lit(grids).cast("array<int>")
    exploded = events.withColumn(
        "level", explode(F.filter(levels, lambda g: g >= col("grid")))
    )
    sizes = _cell_sizes("level")
    cell = (
        floor(pos / sizes[axis])
        for axis, (pos, _, _) in _window_extents(col("level")).items()
    )
    return exploded.select(xxhash64("level", *cell).alias("cell"), *events.columns)


def _select_best_parents(
    children: DataFrame, parents: DataFrame, keep: Column, *more: Column
) -> DataFrame:
    """Return one row per child, with its `best` parent rank so far and the aggregates in `more`.

    `keep` must be true for at least one joined row per child, so unmatched children are retained.
    """
    windows = parents.select(
        *(name for name in parents.columns if name != "parent"),
        *(
            col(f"parent.{name}").alias(f"parent_{name}")
            for name in ("rank", *_MEASURES[1:])
        ),
        reach_km(col("parent.mag")).alias("reach_km"),
        reach_ms(col("parent.mag")).alias("reach_ms"),
    )
    distance = great_circle_km(
        "latitude", "longitude", "parent_latitude", "parent_longitude"
    )
    is_better = (
        expr(f"parent_rank < {_RANK_TO_BEAT_SQL}")
        & try_subtract("time_ms", "parent_time_ms").between(1, col("reach_ms"))
        & (distance <= col("reach_km"))
    )
    best_rank = F.min(when(is_better, col("parent_rank")).otherwise(col("best"))).alias(
        "best"
    )
    return (
        lookup_join(children, windows, ["cell"], "left")
        .filter(keep | is_better)
        .groupBy("rank", "event_id", "grid")
        .agg(*(F.max(name).alias(name) for name in _MEASURES), best_rank, *more)
    )


def _prefilter_parents(
    parents: DataFrame, children: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Filter parents to cells that contain a child, allowing false positives.

    Uses a broadcast bitmap to avoid shuffling the parents.
    """
    word = expr(f"shiftright(cell, 6) & {_BITMAP_WORDS - 1}").alias("word")
    bit = expr("shiftleft(1L, int(cell & 63))")
    bitmap = warehouse.stage(
        "marked_cells", children.groupBy(word).agg(bit_or(bit).alias("bits"))
    )
    joined = parents.select("*", word).join(broadcast(bitmap), "word")
    return joined.filter(bit.bitwiseAND(col("bits")) != 0).select(parents.columns)


def _search_remaining_candidates(
    children: DataFrame,
    parents: DataFrame,
    rank_cutoffs: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Return each child's best parent after checking untried candidates that could outrank it."""
    unresolved = lookup_join(children, rank_cutoffs, ["cell"]).filter(
        f"tried < {_RANK_TO_BEAT_SQL}"
    )
    bounds = unresolved.groupBy("cell", "tried").agg(
        expr(f"max({_RANK_TO_BEAT_SQL}) AS to_beat"), F.max("time_ms").alias("latest")
    )
    candidates = lookup_join(
        parents, warehouse.stage("doubtful_cells", bounds), ["cell"]
    ).filter(
        "parent.rank = tried OR (parent.rank BETWEEN tried AND to_beat AND parent.time_ms < latest)"
    )
    candidates = warehouse.stage("other_shocks", candidates.select(parents.columns))
    return _select_best_parents(unresolved, candidates, expr("parent_rank = tried"))


def _search_cells(
    events: DataFrame,
    grids: Sequence[int],
    parents: DataFrame,
    warehouse: Warehouse,
    leaders: int,
) -> DataFrame:
    """Return every event with the rank of its `best` parent on these grids, if any."""
    partition = f"coarsest={max(grids, default=0)}"
    ranked = top_k_per_group(parents, ["cell"], ["parent.rank"], leaders)
    top_parents = warehouse.stage("leading_shocks", ranked)
    is_last = col("position") == leaders

    is_boundary = coalesce("position", lit(1)).isin(1, leaders)
    cutoff = F.min(when(is_last, col("parent_rank"))).alias("tried")
    matches = _select_best_parents(
        _assign_child_cells(events, grids), top_parents, is_boundary, cutoff
    )
    matches = matches.selectExpr(
        *events.columns, f"(tried < {_RANK_TO_BEAT_SQL}) IS TRUE AS in_doubt"
    )
    matches = warehouse.stage(f"likely_parents/{partition}", matches)

    unresolved = _assign_child_cells(matches.filter("in_doubt"), grids)
    rank_cutoffs = top_parents.filter(is_last).selectExpr(
        "cell", "parent.rank AS tried"
    )
    resolved = _search_remaining_candidates(
        unresolved, parents, rank_cutoffs, warehouse
    )
    resolved = warehouse.stage(f"doubtful_children/{partition}", resolved)
    return matches.filter("NOT in_doubt").drop("in_doubt").unionByName(resolved)


def _plan_grid_passes(events: DataFrame) -> list[list[int]]:
    """Group the non-empty grids, coarsest first, into passes with growing event counts."""
    passes, prior_total, total = [[]], 0, 0
    for grid, size in sorted(events.groupBy("grid").count().collect(), reverse=True):
        if passes[-1] and total + size > max(
            FIRST_PASS_EVENTS, _PASS_GROWTH_FACTOR * prior_total
        ):
            passes.append([])
            prior_total = total
        passes[-1].append(grid)
        total += size
    return passes


def find_parents(
    quakes: DataFrame, warehouse: Warehouse, leaders: int = TOP_CANDIDATES
) -> DataFrame:
    """Return every earthquake with its `rank`, and its parent's rank as `best` (null if none)."""
    grid = ceil(least(greatest("mag", lit(_GRIDS[0])), lit(_GRIDS[1]))).cast("int")
    # Rank by parent preference: strongest, then earliest, then lowest id. Ranks may have gaps.
    ordered = quakes.select("event_id", *_MEASURES).orderBy(
        -col("mag"), "time_ms", "event_id"
    )
    ranked = ordered.withColumns({"rank": monotonically_increasing_id(), "grid": grid})
    events = warehouse.stage("ranked_shocks", ranked)

    unmatched = events.withColumn("best", lit(None).cast("bigint"))
    results = []
    for grids in _plan_grid_passes(events):
        parents = _explode_parent_cells(events.filter(col("grid").isin(grids)))
        if results:
            parents = _prefilter_parents(
                parents, _assign_child_cells(unmatched, grids), warehouse
            )
        searched = _search_cells(unmatched, grids, parents, warehouse, leaders)
        needs_next_pass = isnull("best") & (col("grid") < min(grids, default=0))
        unmatched = searched.filter(needs_next_pass)
        results.append(searched.filter(~needs_next_pass))
    return reduce(DataFrame.union, results)


def _resolve_lineages(events: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return each parent event (`head`) with its id, `depth`, main shock and sequence size.

    Most events have no children and are excluded from the iterative chain traversal.
    """
    child_counts = (
        filter_not_null(events, ["best"]).groupBy(col("best").alias("rank")).count()
    )
    child_counts = warehouse.stage("child_counts", child_counts)
    parents = lookup_join(
        events.select("rank", "event_id", "best"), child_counts, ["rank"]
    )
    parents = warehouse.stage("parent_shocks", parents)
    roots = chain_ends(filter_not_null(parents, ["best"]), "rank", "best")
    with_root = parents.join(roots, "rank", "left").withColumn(
        "root", coalesce("root", "rank")
    )
    sequences = with_root.groupBy("root").agg(
        expr("max(event_id) FILTER (WHERE best IS NULL) AS mainshock_id"),
        expr("sum(count) AS aftershocks"),
    )
    return lookup_join(
        with_root, warehouse.stage("sequence_sizes", sequences), ["root"]
    ).selectExpr(
        "rank AS head",
        "event_id AS head_id",
        "coalesce(depth, 0) AS depth",
        "mainshock_id",
        "aftershocks",
    )


def decluster(
    reports: DataFrame, warehouse: Warehouse, leaders: int = TOP_CANDIDATES
) -> DataFrame:
    """Store the current reports of the main shocks and return all events with their sequences."""
    quakes = warehouse.stage(
        "shocks", filter_not_null(get_located_earthquakes(reports), ["time_ms"])
    )
    events = find_parents(quakes, warehouse, leaders)
    mainshock_ids = events.filter("best IS NULL").select("event_id")
    warehouse.overwrite(
        DECLUSTERED, lookup_join(quakes, mainshock_ids, ["event_id"], "left_semi")
    )

    lineages = warehouse.stage("lineages", _resolve_lineages(events, warehouse))
    join_key = coalesce("best", "rank").alias("head")
    members = events.select("event_id", "mag", "time_ms", "best", join_key)
    return lookup_join(members, lineages, ["head"], "left").selectExpr(
        "event_id",
        "mag",
        "time_ms",
        "if(best IS NULL, NULL, head_id) AS parent_id",
        "coalesce(mainshock_id, event_id) AS mainshock_id",
        "if(best IS NULL, 0, depth + 1) AS generation",
        "coalesce(aftershocks, 0) + 1 AS sequence_events",
    )


def aftershock_sequences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a catalogue of main shocks only and return every earthquake's place in its sequence.

    Events are deduplicated to their latest revision. An event's parent is the strongest earlier
    event of at least its magnitude whose window contains it; ties are broken by earliest time, then
    lowest id. Following `generation` parent links leads to the main shock, which has no parent.
    """
    return decluster(QUAKE_REPORTS.read(spark, data_dir), Warehouse(spark, output_dir))
