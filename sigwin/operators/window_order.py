"""Sort each window's samples in file order, with skew handling for oversized windows."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count

from sigwin.functions.scalars import finite_or_null
from sigwin.operators.ordering import OrderedGroups
from sigwin.operators.quality import (
    WindowSettings,
    is_in_window,
    is_valid_sample,
    window_uid,
)
from sigwin.runtime import materialize, create_small_dataframe
from sigwin.schemas import WINDOW_KEY

MAX_BROADCAST_WINDOWS = 100_000

# Samples compress so well that partitions of the usual size in bytes would be far too large to sort in memory.
SAMPLES_PER_SORT = 400_000


def _repartition_by_window(rows: DataFrame, n_samples: int) -> DataFrame:
    """Repartition by ``window_uid``, targeting at most ``SAMPLES_PER_SORT`` samples per partition."""
    if n_samples <= SAMPLES_PER_SORT:
        return rows
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(math.ceil(n_samples / SAMPLES_PER_SORT), parallelism), "window_uid"
    )


def map_windows(
    samples: DataFrame,
    settings: WindowSettings,
    step: Callable[[OrderedGroups], DataFrame],
    sizes: DataFrame | None = None,
    packs: bool = False,
) -> DataFrame:
    """Apply ``step`` to the samples of all windows, grouped by ``window_uid`` and ordered by ``row_no``.

    ``step`` also receives ``subject``, ``stamp`` (null unless finite), ``x``, ``y`` and ``valid``. Regular windows
    need one shuffle. Oversized windows, e.g. from a recording with a stuck window ID, are range-partitioned
    separately; if there are too many to broadcast their IDs, all windows are range-partitioned. They are detected by
    counting rows per key, unless the caller passes ``sizes``: the key and ``orig_len`` of every window in ``samples``.

    The shuffle partition count scales with the number of samples, unless ``packs`` indicates that ``step`` packs the
    samples before its own shuffle.
    """
    if sizes is None:
        sizes = samples.groupBy(*WINDOW_KEY).agg(count("*").alias("orig_len"))
    oversized_windows = sizes.filter(
        is_in_window() & (col("orig_len") > settings.max_task_samples)
    )
    oversized_ids = oversized_windows.select(window_uid()).take(
        MAX_BROADCAST_WINDOWS + 1
    )

    rows = samples.filter(is_in_window()).select(
        window_uid(),
        "subject",
        "row_no",
        finite_or_null("time_stamp").alias("stamp"),
        col("gaze_point_x").alias("x"),
        col("gaze_point_y").alias("y"),
        is_valid_sample().alias("valid"),
    )
    keys, order_by = ["window_uid"], ["row_no"]
    n_to_sort = 0 if packs else samples.count()
    if not oversized_ids:
        return step(
            OrderedGroups(_repartition_by_window(rows, n_to_sort), keys, order_by)
        )
    if len(oversized_ids) > MAX_BROADCAST_WINDOWS:
        return step(OrderedGroups.in_ranges(rows, keys, order_by))
    broadcast_ids = broadcast(
        create_small_dataframe(samples.sparkSession, oversized_ids, "window_uid string")
    )
    regular_result = step(
        OrderedGroups(
            _repartition_by_window(
                rows.join(broadcast_ids, keys, "left_anti"), n_to_sort
            ),
            keys,
            order_by,
        )
    )
    # Range partitioning reads its input twice; materialize these rows so the full table is scanned only once.
    oversized_rows = materialize(rows.join(broadcast_ids, keys, "left_semi"))
    return regular_result.unionByName(
        step(OrderedGroups.in_ranges(oversized_rows, keys, order_by))
    )
