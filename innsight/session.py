"""Session helpers: a configured SparkSession and the shared output location."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_CONF = "innsight.output.dir"
RUN = "run"
AT_ONCE = 5


def build_session(master: str | None = None, app: str = "innsight",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    On a cluster pass no master and let the submit configuration decide;
    ``shuffle_partitions`` is a starting point that AQE coalesces at run time.
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    b = (b.config("spark.ui.enabled", "false")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-shared folder for outputs and lineage cuts.

    ``innsight.output.dir`` when set, else the session's ``spark.checkpoint.dir``.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(f"set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a shared folder")
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/innsight/{job}/{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext`` checkpoints at the shared root when not yet set."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_root(spark)}/innsight/checkpoints")


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and continue from there.

    Used where one cleaned input feeds several branches of a plan (ranks and
    their slice counts, window bounds, label counts): without it each branch
    would scan and deduplicate the source again.  The checkpoint also cuts the
    lineage, so a lost executor recomputes from the written files.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def side_by_side(spark: SparkSession, calls: Iterable[Callable[[], object]]) -> list:
    """The results of ``calls``, in their order, with up to ``AT_ONCE`` of them running at a time.

    For independent work of many short Spark jobs, such as fitting models: one call's
    jobs fill the cores that another's leave idle.
    """
    with ThreadPoolExecutor(AT_ONCE) as pool:
        return [started.result() for started in [pool.submit(inheritable_thread_target(spark)(call)) for call in calls]]


def new_run_id() -> str:
    """Sortable id of one run: UTC time to the microsecond plus a random suffix."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:6]


def latest_run(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Rows of the newest ``run`` (per ``keys`` when given), without the run column.

    Stores that are written again by design (reloads, recomputed days) add a new
    run folder instead of replacing files; readers see the newest run only.
    For a whole table the newest run is looked up first (one value from the
    partition column, no data read) and applied as a literal filter, so the scan
    prunes the older runs' folders.  Tables without a run column are returned
    as they are.
    """
    if RUN not in df.columns:
        return df
    if not keys:
        newest = df.agg(F.max(RUN)).first()[0]
        return df.where(F.col(RUN) == F.lit(newest)).drop(RUN)
    newest = df.groupBy(*keys).agg(F.max(RUN).alias(RUN))
    return df.join(newest, [*keys, RUN], "left_semi").drop(RUN)
