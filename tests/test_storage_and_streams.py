"""Publishing, re-running and restarting: tables, backfill months, training file, streams."""

import os
import tempfile

import pandas as pd

from creditflow.plans import backfill, credit_jobs
from creditflow.plans.context import Inputs
from creditflow.sources.storage import VersionedTable, new_work_dir


def test_versioned_table_switches_only_on_complete_versions(spark):
    table = VersionedTable(spark, new_work_dir(spark, "test_table"), None)
    assert not table.exists()
    table.publish(spark.range(3))
    table.publish(spark.range(5))
    assert table.current_version() == 2 and table.read().count() == 5


def test_credit_upsert_replay_changes_nothing(spark, sf_dir):
    root = new_work_dir(spark, "test_credits")
    first = credit_jobs.credit_upsert(spark, sf_dir, root).toPandas()
    again = credit_jobs.credit_upsert(spark, sf_dir, root).toPandas()
    key = ["conv_id", "session_id"]
    pd.testing.assert_frame_equal(
        first.sort_values(key).reset_index(drop=True), again.sort_values(key).reset_index(drop=True)
    )


def test_backfill_rerun_replaces_only_that_month(spark, sf_dir):
    root = new_work_dir(spark, "test_backfill")
    inputs = Inputs(spark, sf_dir)
    backfill.write_months(spark, inputs, ["2024-09", "2024-10"], root)
    before = backfill.read_months(spark, root).groupBy("month").count().toPandas().set_index("month")["count"]
    backfill.write_months(spark, inputs, ["2024-10"], root)
    after = backfill.read_months(spark, root).groupBy("month").count().toPandas().set_index("month")["count"]
    assert before.to_dict() == after.to_dict()
    assert VersionedTable(spark, f"{root}/month=2024-10").current_version() == 2
    assert VersionedTable(spark, f"{root}/month=2024-09").current_version() == 1


def _split_feed(spark, sf_dir, name, pieces, folder):
    """Copy a feed as several files, rows spread by a hash, so rows arrive out of order."""
    from pyspark.sql import functions as F

    df = spark.read.parquet(f"{sf_dir}/{name}.parquet")
    piece = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(pieces))
    for i in range(pieces):
        df.where(piece == i).coalesce(1).write.parquet(f"{folder}/{name}-{pieces - i:03d}.parquet")


def test_empty_report_exports_header_only(spark, small_dir):
    from creditflow.plans.report_jobs import export_report
    from creditflow.sources.schemas import CHANNEL_REPORT

    root = new_work_dir(spark, "test_export") + "/channel_reporting.csv"
    path = export_report(spark, spark.createDataFrame([], CHANNEL_REPORT), root)
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    assert open(os.path.join(path, files[0])).read().strip() == "channel_name,date,cost,ihc,ihc_revenue,cpo,roas"


def test_training_file_reads_ids_as_text_from_lines_and_arrays(spark):
    import json

    from creditflow.sources.feeds import read_training_file

    folder = tempfile.mkdtemp(prefix="creditflow-training-")
    # Made-up training records; the order id looks numeric on purpose.
    record = {
        "conversion_id": "000000000252", "session_id": "ses_1", "timestamp": "2024-10-01 10:00:00",
        "channel_label": "Referral", "holder_engagement": 0, "closer_engagement": 1,
        "conversion": 1, "impression_interaction": 0,
    }
    with open(os.path.join(folder, "lines.json"), "w") as f:
        f.write(json.dumps(record) + "\n")
    with open(os.path.join(folder, "array.json"), "w") as f:
        json.dump([record, dict(record, session_id="ses_2")], f, indent=2)
    lines = read_training_file(spark, os.path.join(folder, "lines.json")).collect()
    array = read_training_file(spark, os.path.join(folder, "array.json"), json_array=True).collect()
    assert [r.conversion_id for r in lines] == ["000000000252"]
    assert [r.session_id for r in array] == ["ses_1", "ses_2"]


def test_truncate_keeps_schema_and_empties_the_table(spark):
    from creditflow.sources.schemas import CREDITS

    table = VersionedTable(spark, new_work_dir(spark, "test_truncate"), CREDITS)
    table.publish(spark.createDataFrame([("c1", "s1", 1.0)], CREDITS))
    table.truncate()
    assert table.read().count() == 0 and table.read().schema == CREDITS
