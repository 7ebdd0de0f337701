from __future__ import annotations

from hourledger.plans.ingest.replay import resume_interrupted_ingest
from hourledger.scratch import materialize
from hourledger.sizing import get_sized_session, tasks_for
from tests.helpers import SMALL_TASKS, assert_matches_sql, settings


def test_large_table_gets_isolated_session_with_more_and_smaller_partitions(spark):
    df = materialize(spark.range(50_000))
    assert get_sized_session(df) is spark
    with settings(spark, SMALL_TASKS | {"spark.sql.session.timeZone": "Europe/Warsaw"}):
        original_conf = spark.conf.getAll
        sized_session = get_sized_session(df)
        assert spark.conf.getAll == original_conf
        assert sized_session._jconf.numShufflePartitions() == tasks_for(df) > 10
    assert sized_session._jconf.filesMaxPartitionBytes() == 8 << 20
    assert sized_session.conf.get("spark.sql.session.timeZone") == "Europe/Warsaw"


def test_resumed_ingest_gives_same_result_with_smaller_tasks(spark, sample):
    with settings(spark, SMALL_TASKS):
        audit_df = resume_interrupted_ingest(spark, sample)
        assert_matches_sql(audit_df, "resume_interrupted_ingest", sample)
