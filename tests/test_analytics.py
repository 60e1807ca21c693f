import pytest

from healthreg.plans import analytics as A
from tests.oracle import assert_same_bag

CASES = [
    ("facility_headcount", A.facility_headcount, A.FACILITY_HEADCOUNT_SQL),
    ("sus_share_by_facility", A.sus_share_by_facility, A.SUS_SHARE_BY_FACILITY_SQL),
    ("weekly_hours_by_professional", A.weekly_hours_by_professional, A.WEEKLY_HOURS_BY_PROFESSIONAL_SQL),
    ("facility_weekly_capacity", A.facility_weekly_capacity, A.FACILITY_WEEKLY_CAPACITY_SQL),
    ("multi_facility_professionals", A.multi_facility_professionals, A.MULTI_FACILITY_PROFESSIONALS_SQL),
    ("workforce_entrants", A.workforce_entrants, A.WORKFORCE_ENTRANTS_SQL),
    ("occupation_trend", A.occupation_trend, A.OCCUPATION_TREND_SQL),
    ("top_occupations", A.top_occupations, A.TOP_OCCUPATIONS_SQL),
    ("workforce_rollup", A.workforce_rollup, A.WORKFORCE_ROLLUP_SQL),
    ("state_workforce_summary", A.state_workforce_summary, A.STATE_WORKFORCE_SUMMARY_SQL),
    ("occupation_mix_by_municipality", A.occupation_mix_by_municipality, A.OCCUPATION_MIX_BY_MUNICIPALITY_SQL),
    ("municipality_workforce_per_capita", A.municipality_workforce_per_capita, A.MUNICIPALITY_WORKFORCE_PER_CAPITA_SQL),
    ("facility_rank_by_workforce", A.facility_rank_by_workforce, A.FACILITY_RANK_BY_WORKFORCE_SQL),
    ("service_coverage_by_municipality", A.service_coverage_by_municipality, A.SERVICE_COVERAGE_BY_MUNICIPALITY_SQL),
    ("municipalities_without_service", A.municipalities_without_service, A.MUNICIPALITIES_WITHOUT_SERVICE_SQL),
    ("facility_service_profile", A.facility_service_profile, A.FACILITY_SERVICE_PROFILE_SQL),
]


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_analytics_matches_sql(spark, request, root_name, name, job, sql):
    root = request.getfixturevalue(root_name)
    assert_same_bag(job(spark, root), root, sql)
