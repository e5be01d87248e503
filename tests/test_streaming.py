"""Streams over a landing folder equal the batch result, across a restart."""

import os
import tempfile

import pytest
from fixture import fixture_raw
from oracle import same_rows
from orderlens.operators import aggregates as A
from orderlens.plans.prepare import prepare_orders
from orderlens.streaming import orders as ST

# How the totals of each running aggregate are read, and the batch result that they equal.
VIEWS = {
    "customer_counts": (ST.customer_counts_view, A.customer_order_counts),
    "customer_ledger": (ST.kpi_view, A.kpi_summary),
    "monthly_revenue": (ST.monthly_revenue_view, A.monthly_revenue),
    "status_counts": (ST.status_share_view, A.status_share),
}


def _land(raw, landing, file_id):
    raw.where(raw.file_id == file_id).coalesce(1).write.parquet(os.path.join(landing, f"part-{file_id:04d}"))


def test_running_aggregates_survive_a_restart(spark):
    # The fixture rows split into two export files that land one after the other.
    base = fixture_raw(spark)
    raw = base.withColumn("file_id", (base.sheet_row % 2 + 1).cast("bigint"))
    root = tempfile.mkdtemp(prefix="orderlens-stream-")
    landing = os.path.join(root, "landing")
    _land(raw, landing, 1)
    kinds = ["monthly_revenue", "customer_counts", "status_counts"]
    for kind in kinds:
        ST.start_running_aggregate(
            ST.order_stream(spark, landing), kind, os.path.join(root, kind), os.path.join(root, f"{kind}-cp")
        ).awaitTermination()
    _land(raw, landing, 2)
    for kind in kinds:
        ST.start_running_aggregate(
            ST.order_stream(spark, landing), kind, os.path.join(root, kind), os.path.join(root, f"{kind}-cp")
        ).awaitTermination()
    prepared = prepare_orders(raw)
    monthly = ST.monthly_revenue_view(ST.current_totals(spark, os.path.join(root, "monthly_revenue"), "monthly_revenue"))
    assert same_rows(monthly.toPandas(), A.monthly_revenue(prepared).toPandas()) is None
    customers = ST.customer_counts_view(ST.current_totals(spark, os.path.join(root, "customer_counts"), "customer_counts"))
    assert same_rows(customers.toPandas(), A.customer_order_counts(prepared).toPandas()) is None
    status = ST.status_share_view(ST.current_totals(spark, os.path.join(root, "status_counts"), "status_counts"))
    assert same_rows(status.toPandas(), A.status_share(prepared).toPandas()) is None
    # Each landed file was its own micro-batch, one before and one after the restart.
    assert sorted(os.listdir(os.path.join(root, "customer_counts"))) == ["batch_id=0", "batch_id=1"]


def test_totals_read_from_a_snapshot_equal_the_batch_result(spark):
    # The fixture rows split into three export files; a snapshot is taken after the second.
    base = fixture_raw(spark)
    raw = base.withColumn("file_id", (base.sheet_row % 3 + 1).cast("bigint"))
    root = tempfile.mkdtemp(prefix="orderlens-compact-")
    landing, result, checkpoint = (os.path.join(root, d) for d in ("landing", "result", "checkpoint"))
    snapshots = os.path.join(root, "snapshots")

    def run():
        ST.start_running_aggregate(ST.order_stream(spark, landing), "customer_counts", result, checkpoint).awaitTermination()

    _land(raw, landing, 1)
    _land(raw, landing, 2)
    run()
    assert ST.compact_totals(spark, result, "customer_counts", snapshots) == 1
    _land(raw, landing, 3)
    run()
    expected = A.customer_order_counts(prepare_orders(raw)).toPandas()
    for snaps in (None, snapshots):
        got = ST.customer_counts_view(ST.current_totals(spark, result, "customer_counts", snaps))
        assert same_rows(got.toPandas(), expected) is None
    # Up to the snapshot, the totals are those of the first two files only.
    early = ST.current_totals(spark, result, "customer_counts", snapshots, upto=1)
    first_two = A.customer_order_counts(prepare_orders(raw.where(raw.file_id <= 2))).toPandas()
    assert same_rows(ST.customer_counts_view(early).toPandas(), first_two) is None
    assert ST.compact_totals(spark, result, "customer_counts", snapshots) == 2
    again = ST.customer_counts_view(ST.current_totals(spark, result, "customer_counts", snapshots))
    assert same_rows(again.toPandas(), expected) is None
    # A bound before the newest snapshot falls back to the older one.
    older = ST.customer_counts_view(ST.current_totals(spark, result, "customer_counts", snapshots, upto=1))
    assert same_rows(older.toPandas(), first_two) is None


@pytest.mark.parametrize("kind", ["customer_counts", "customer_ledger", "monthly_revenue", "status_counts"])
def test_waiting_files_share_a_batch_bounded_by_size(spark, kind):
    # The fixture rows split into three small export files that wait together.
    base = fixture_raw(spark)
    raw = base.withColumn("file_id", (base.sheet_row % 3 + 1).cast("bigint"))
    root = tempfile.mkdtemp(prefix="orderlens-backlog-")
    landing, result, checkpoint = (os.path.join(root, d) for d in ("landing", "result", "checkpoint"))
    for file_id in (1, 2, 3):
        _land(raw, landing, file_id)
    stream = ST.order_stream(spark, landing, bytes_per_batch=1 << 30)
    ST.start_running_aggregate(stream, kind, result, checkpoint).awaitTermination()
    assert os.listdir(result) == ["batch_id=0"]
    view, expected = VIEWS[kind]
    got = view(ST.current_totals(spark, result, kind))
    assert same_rows(got.toPandas(), expected(prepare_orders(raw)).toPandas()) is None


def test_waiting_files_are_prepared_in_one_batch(spark):
    # The fixture rows split into three small export files; the last lands after a stop.
    base = fixture_raw(spark)
    raw = base.withColumn("file_id", (base.sheet_row % 3 + 1).cast("bigint"))
    root = tempfile.mkdtemp(prefix="orderlens-ingest-")
    landing, output, checkpoint = (os.path.join(root, d) for d in ("landing", "output", "checkpoint"))
    for files in ((1, 2), (3,)):
        for file_id in files:
            _land(raw, landing, file_id)
        stream = ST.order_stream(spark, landing, bytes_per_batch=1 << 30)
        ST.start_incremental_ingest(stream, output, checkpoint).awaitTermination()
    commits = [name for name in os.listdir(os.path.join(checkpoint, "commits")) if name.isdigit()]
    assert sorted(commits) == ["0", "1"]
    expected = prepare_orders(raw, keep=ST.LINEAGE).select(*ST.INGEST_COLUMNS)
    assert same_rows(ST.read_ingested(spark, output).toPandas(), expected.toPandas()) is None


def test_state_partitions_are_chosen_at_the_first_start(spark):
    # A restart keeps the partitions of the checkpoint; the session keeps its own setting.
    raw = fixture_raw(spark)
    root = tempfile.mkdtemp(prefix="orderlens-state-")
    landing, result, checkpoint = (os.path.join(root, d) for d in ("landing", "result", "checkpoint"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    for part, partitions in ((0, 3), (1, 5)):
        raw.where(raw.sheet_row % 2 == part).coalesce(1).write.parquet(os.path.join(landing, str(part)))
        stream = ST.order_stream(spark, landing)
        ST.start_running_aggregate(
            stream, "customer_ledger", result, checkpoint, state_partitions=partitions
        ).awaitTermination()
    stored = [name for name in os.listdir(os.path.join(checkpoint, "state", "0")) if name.isdigit()]
    assert sorted(stored) == ["0", "1", "2"]
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    got = ST.kpi_view(ST.current_totals(spark, result, "customer_ledger"))
    assert same_rows(got.toPandas(), A.kpi_summary(prepare_orders(raw)).toPandas()) is None


def test_ingest_cleans_with_compiled_projections(spark):
    # The session's own limit would leave the cleaning of all columns to the interpreter.
    root = tempfile.mkdtemp(prefix="orderlens-compiled-")
    landing, output, checkpoint = (os.path.join(root, d) for d in ("landing", "output", "checkpoint"))
    fixture_raw(spark).coalesce(1).write.parquet(landing)
    key, before = "spark.sql.codegen.hugeMethodLimit", spark.conf.get("spark.sql.codegen.hugeMethodLimit")
    spark.conf.set(key, "65535")
    try:
        query = ST.start_incremental_ingest(ST.order_stream(spark, landing), output, checkpoint)
        query.awaitTermination()
        assert spark.conf.get(key) == "65535"
    finally:
        spark.conf.set(key, before)
    used = query._jsq.streamingQuery().lastExecution().sparkSession().conf().get(key)
    assert used == "8000"
