import pytest

from healthreg.operators import quality
from healthreg.plans import reports
from tests.oracle import assert_same_bag

CASES = [
    ("state_code_audit", reports.state_code_audit, reports.STATE_CODE_AUDIT_SQL),
    ("duplicate_row_report", reports.duplicate_row_report, reports.DUPLICATE_ROW_REPORT_SQL),
    ("raw_table_profile", reports.raw_table_profile, reports.RAW_TABLE_PROFILE_SQL),
    ("snapshot_volume_report", reports.snapshot_volume_report, reports.SNAPSHOT_VOLUME_REPORT_SQL),
    ("orphan_key_report", reports.orphan_key_report, reports.ORPHAN_KEY_REPORT_SQL),
    ("service_catalog_gaps", reports.service_catalog_gaps, reports.SERVICE_CATALOG_GAPS_SQL),
    ("unlisted_professionals", reports.unlisted_professionals, reports.UNLISTED_PROFESSIONALS_SQL),
    ("late_row_report", reports.late_row_report, reports.LATE_ROW_REPORT_SQL),
]


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, request, root_name, name, job, sql):
    root = request.getfixturevalue(root_name)
    assert_same_bag(job(spark, root), root, sql)


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_postcode_quarantine_matches_sql(spark, request, root_name, scratch):
    root = request.getfixturevalue(root_name)
    assert_same_bag(reports.postcode_quarantine(spark, root, out=scratch), root, reports.POSTCODE_QUARANTINE_SQL)


def test_postcode_rules(spark):
    # made-up postcodes covering each rule
    rows = [("202401", "F", v) for v in ["01310-100", " 01310100 ", "00000000", "00000-000", None, "  ", "1310100", "０1310100"]]
    df = spark.createDataFrame(rows, "PERIODO string, CO_UNIDADE string, CO_CEP string")
    got = [(r.CO_CEP, r.CEP_NORMALIZADO, r.REASON) for r in quality.postcode_quarantine(df).collect()]
    assert got == [
        ("01310-100", "01310100", None),
        (" 01310100 ", "01310100", None),
        ("00000000", None, "zeros"),
        ("00000-000", None, "zeros"),
        (None, None, "missing"),
        ("  ", None, "missing"),
        ("1310100", None, "format"),
        ("０1310100", None, "format"),
    ]


def test_late_rows_uses_month_close_plus_grace(spark):
    import datetime as dt

    rows = [("202401", dt.datetime(2024, 2, 8, 0, 0)), ("202401", dt.datetime(2024, 2, 8, 0, 0, 1)), ("202312", dt.datetime(2023, 12, 31))]
    df = spark.createDataFrame(rows, "PERIODO string, DT_CARGA timestamp_ntz")
    got = {r.PERIODO: (r.ROWS, r.LATE_ROWS, round(r.MAX_DELAY_DAYS, 6)) for r in quality.late_rows(df).collect()}
    assert got == {"202401": (2, 1, round(7 + 1 / 86400, 6)), "202312": (1, 0, -1.0)}
