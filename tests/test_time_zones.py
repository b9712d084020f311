"""Results are the same instants whatever the session time zone."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logwarden.plans import dashboards, detections, hosttext, registry


def _instants(df):
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(f.name).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.unix_date(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name))
    rows = [tuple(r) for r in df.select(*cols).collect()]
    return sorted(rows, key=lambda t: tuple((x is None, repr(x)) for x in t))


@pytest.mark.parametrize("job", [hosttext.parse_syslog, dashboards.events_per_type_minute,
                                 dashboards.distinct_sources_per_agent_day_approx,
                                 detections.brute_force, registry.agent_dashboard,
                                 detections.encode_alerts],
                         ids=lambda j: j.__name__)
def test_session_zone_does_not_change_results(spark, data_root, job):
    path = f"{data_root}/sf0.01"
    utc = _instants(job(spark, path))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = _instants(job(spark, path))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc and utc
