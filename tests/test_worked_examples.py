"""Check reports and analyses against hand-calculated values for five synthetic customers.

| Customer | Months   | Monthly premium     | Signed up | R, F, M | Segment |
| a        | Jan      | 10                  | 29 Dec    | 3, 1, 1 | low     |
| b        | Jan, Dec | 20                  | 28 Dec    | 2, 2, 2 | low     |
| c        | Oct-Dec  | 20, 40, 30          | 30 Dec    | 4, 3, 3 | low     |
| d        | Sep-Dec  | 40                  | 27 Dec    | 1, 4, 4 | medium  |
| e        | Oct-Dec  | 50, and 100 dollars | 31 Dec    | 5, 5, 5 | high    |
"""

from datetime import date

import pytest

from policymart.catalogue import discover_queries
from policymart.concurrency import map_concurrently
from policymart.schemas import (
    CUSTOMER_FEED,
    FEEDS,
    FLAG_FEED,
    FLAGS,
    MONTH,
    POLICY_FEED,
)
from tests.awkward_tables import write_tables
from tests.comparison import assert_same_rows
from tests.rows import create_feed_df, history

LOW = "1. Bajo"
MEDIUM = "2. Medio"
HIGH = "3. Alto"
SLOPE = 40 * (2.5 + 3.5 + 4.5 + 5.5) / 143
INTERCEPT = 160 / 12 - 6.5 * SLOPE

# Query name -> (SQL predicate selecting the rows to compare, expected rows).
EXAMPLES = {
    "report_channel_share": (
        "true",
        [("01", "AGENCIAS", 12, 4, 0.75), ("03", "TELEMARKETING", 4, 1, 0.25)],
    ),
    "report_product_share": (
        "true",
        [
            ("0001", "VIDA", 450.0, 13.0, 450 / 1587, 2),
            ("0002", None, 1137.0, 11.37, 1137 / 1587, 1),
        ],
    ),
    "report_channel_agency": (
        "true",
        [
            ("01", "0001", "NORTE", 1337.0, 3, 1337 / 1427, 1),
            ("01", "0002", None, 90.0, 1, 90 / 1427, 2),
            ("03", "0002", None, 160.0, 1, 1.0, 1),
        ],
    ),
    "report_geo_premium": (
        "area_level IN ('country', 'province')",
        [
            ("country", None, None, None, 1587.0, 5),
            ("province", "COSTA", "RÍO", None, 1427.0, 4),
            ("province", "", "", None, 160.0, 1),
        ],
    ),
    "report_premium_cube": (
        "summed_over >= 13",
        [
            (15, None, None, None, None, 16, 5, 1587.0, 24.37),
            (14, None, None, None, "A", 12, 4, 1427.0, 20.37),
            (14, None, None, None, "P", 4, 1, 160.0, 4.0),
            (13, None, None, "0001", None, 13, 5, 450.0, 13.0),
            (13, None, None, "0002", None, 3, 1, 1137.0, 11.37),
        ],
    ),
    "report_monthly_growth": (
        "snapshot_month IN ('201001', '201002', '201009', '201012')",
        [
            ("201001", 30.0, 2, None, None, 489 / 11),
            ("201002", 0.0, 0, -30.0, -1.0, 489 / 11),
            ("201009", 40.0, 1, 40.0, None, 489 / 11),
            ("201012", 519.0, 4, 10.0, 10 / 509, 489 / 11),
        ],
    ),
    "report_sales_forecast": (
        "series_code = '03'",
        [
            ("channel", "03", str(201088 + x), INTERCEPT + SLOPE * x, SLOPE, INTERCEPT)
            for x in range(13, 25)
        ],
    ),
    "forecast_premium_smoothing": (
        "product_code = '0002'",
        [
            ("0001", "0002", f"20110{h}", 379 * (1.01375 + 0.198375 * h))
            for h in (1, 2, 3)
        ],
    ),
    "report_vip_customers": (
        "true",
        [("e", 1, 6, 214.5, HIGH, "AGENCIAS", 429.0, 23950.0, 4.79)],
    ),
    "report_employment": (
        "true",
        [
            ("EMPLEADO FIJO", 4, 1, 489.0, 2.5, 3.0, 68.625),
            ("PENSIONISTA", 1, 0, 40.0, 5.0, 4.0, 40),
        ],
    ),
    "report_segment_demographics": (
        "trait = 'sex'",
        [
            (LOW, "sex", "F", 3, 1, 1.25),
            (MEDIUM, "sex", "M", 1, 1, 5),
            (HIGH, "sex", "F", 1, 1, 1.25),
        ],
    ),
    "report_cross_sell": ("true", [("e", "flag_tc", "AGENCIAS", 429.0)]),
    "report_retention_risk": ("true", [("d", 5, 4, 40.0, 1, 4, MEDIUM, "201012")]),
    "report_expiring_policies": (
        "true",
        [
            ("d", "0001", date(2011, 4, 1), 90, MEDIUM, 1, 40.0),
            ("e", "0001", date(2011, 1, 1), 0, HIGH, 1, 50.0),
        ],
    ),
    "publish_dashboard_tables": (
        "true",
        [
            ("report_channel_share", 2, 0.0),
            ("report_product_share", 2, 1587.0),
            ("report_monthly_growth", 12, 1587.0),
            ("report_sales_forecast", 7 * 12, 0.0),
            ("report_geo_premium", 7, 4 * 1587.0),
            ("report_channel_agency", 3, 1587.0),
            ("report_vip_customers", 1, 429.0),
            ("report_employment", 2, 529.0),
            ("report_cross_sell", 1, 429.0),
            ("report_retention_risk", 1, 0.0),
        ],
    ),
    "cohort_retention": (
        "cohort_month = '201001'",
        [
            ("201001", n, 2, active, active / 2)
            for n, active in enumerate([2, *[0] * 10, 1])
        ],
    ),
    "customer_coverage_spells": (
        "customer_id IN ('b', 'd')",
        [
            ("b", 1, "201001", "201001", 1, None, True),
            ("b", 2, "201012", "201012", 1, 10, False),
            ("d", 1, "201009", "201012", 4, None, False),
        ],
    ),
    "report_agency_loyalty": ("true", [("0001", 2, 1, 0.5, 30.0, 20.0, 2 / 3)]),
    "premium_bridge": (
        "opening_premium > 0",
        [
            ("201002", 30, 0, 0, 0, 30, 0),
            ("201010", 40, 449, 0, 0, 0, 489),
            ("201011", 489, 0, 20, 0, 0, 509),
            ("201012", 509, 20, 0, 10, 0, 519),
        ],
    ),
    "premium_concentration": (
        "customer_id IN ('a', 'd', 'e')",
        [
            ("e", 1287.0, 1, 1287 / 1587),
            ("d", 160.0, 2, 1447 / 1587),
            ("a", 10.0, 5, 1.0),
        ],
    ),
    "policy_renewal_rates": ("true", [("0001", "201002", 2, 1, 0.5)]),
    "policy_renewal_chains": (
        "customer_id IN ('a', 'b')",
        [
            ("a", "0001", date(2009, 2, 1), date(2010, 2, 1), 1),
            ("b", "0001", date(2009, 2, 15), date(2011, 2, 15), 2),
        ],
    ),
    "product_affinity": (
        "true",
        [("0001", "0002", 1, 0.2, 1.0), ("0002", "0001", 1, 1.0, 1.0)],
    ),
    "rfm_segment_summary": (
        "true",
        [
            (LOW, 3, 60.0, 3, 2, 20.0),
            (MEDIUM, 1, 20.0, 5, 4, 40.0),
            (HIGH, 1, 20.0, 1, 6, 214.5),
        ],
    ),
    "rfm_overall_summary": ("true", [(3, 3, 62.9)]),
    "rfm_quintile_bounds": (
        "metric = 'recency'",
        [
            ("recency", quintile, 1, 0, 6.0 - quintile, 6.0 - quintile)
            for quintile in range(1, 6)
        ],
    ),
    "rfm_segment_migration": (
        "as_of_month = '201010'",
        [
            ("201010", LOW, LOW, 2, 2 / 3),
            ("201010", LOW, MEDIUM, 1, 1 / 3),
            ("201010", "new", LOW, 1, 0.5),
            ("201010", "new", HIGH, 1, 0.5),
        ],
    ),
    # One of the 25 monthly transitions starting in the low segment ends in the medium segment.
    "project_segment_mix": (
        "forecast_month = '201102'",
        [
            ("201102", LOW, 3 * 0.96**2),
            ("201102", MEDIUM, 4 - 3 * 0.96**2),
            ("201102", HIGH, 1.0),
        ],
    ),
    "preview_reload_changes": (
        "customer_id IN ('b', 'c', 'z')",
        [
            ("b", "201012", "removed", 1, 0, 0, -20.0),
            ("c", "201012", "changed", 1, 2, 1, 30.0),
            ("z", "201011", "added", 0, 1, 0, 100.0),
        ],
    ),
    "customer_attribute_versions": (
        "customer_id IN ('b', 'c')",
        [
            ("b", 1, "0001", "100000", "0101001", "A", "201001", None, 2),
            ("c", 1, "0002", "100000", "0101001", "A", "201010", "201011", 1),
            ("c", 2, "0002", None, "0101001", "A", "201011", "201012", 1),
            ("c", 3, "0002", "100000", "0101001", "A", "201012", None, 1),
        ],
    ),
    "validate_landing_files": (
        "true",
        [
            ("bd_cliente.CSV", 3, "customer", "field_count", 11, 0),
            ("bd_cliente.CSV", 4, "customer", "too_long", 10, 51),
            ("bd_cliente.CSV", 5, "customer", "field_count", 1, 0),
        ],
    ),
    "profile_feed_columns": (
        "column_name = 'customer_id' AND feed != 'flag'",
        [
            ("policy", "customer_id", 4, 0, 0, 2, 1, "c", 3),
            ("customer", "customer_id", 0, 0, 0, 0, None, None, 0),
        ],
    ),
}


def lines(customer_id, signup_day, months, premium, **fields):
    common_fields = {
        "customer_id": customer_id,
        "signup_date": f"{signup_day}/12/2010",
        "commission": "1",
    }
    return [
        {MONTH: str(201000 + month), "premium": premium, **common_fields, **fields}
        for month in months
    ]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    pensioner_fields = {
        "sex": "M",
        "status_code": "P",
        "geo_code": "01",
        "channel_code": "03",
    }
    pensioner_fields |= {"agency_code": "0002", "expiry_date": "1/4/2011"}
    monthly_rows = [
        *lines("a", 29, [1], "10", start_date="01/02/2009", expiry_date="01/02/2010"),
        *lines("b", 28, [1], "20", start_date="15/02/2009", expiry_date="15/02/2010"),
        *lines("b", 28, [12], "20", start_date="15/2/2010", expiry_date="15/02/2011"),
        *lines("c", 30, [10], "20", agency_code="0002"),
        *lines("c", 30, [11], "40", agency_code="0002", segment_code=None),
        *lines("c", 30, [12], "30", agency_code="0002"),
        *lines("d", 27, range(9, 13), "40", **pensioner_fields),
        *lines(
            "e", 31, range(10, 13), "50", **dict.fromkeys(FLAGS, "1") | {"flag_tc": "S"}
        ),
    ]
    usd_policy_fields = {
        "product_code": "0002",
        "currency": "USD",
        "expiry_date": "02/04/2011",
    }
    policy_rows = [
        *monthly_rows,
        *lines("e", 31, range(10, 13), "100", **usd_policy_fields),
    ]
    reload_rows = [
        *lines("c", 30, [11], "40"),
        *lines("c", 30, [12, 12], "30"),
        {"customer_id": "z"},
    ]
    landing_lines = ["HEADER", ";" * 9 + "x" * 50, ";" * 10, ";" * 9 + "x" * 51, ""]
    tables = {
        CUSTOMER_FEED.history: history(spark, CUSTOMER_FEED, *monthly_rows).collect(),
        FLAG_FEED.history: history(spark, FLAG_FEED, *monthly_rows).collect(),
        POLICY_FEED.history: history(spark, POLICY_FEED, *policy_rows).collect(),
        POLICY_FEED.table: create_feed_df(spark, POLICY_FEED, *reload_rows).collect(),
        "agency_master": [("0001", "NORTE")],
        "product_master": [("0001", "VIDA")],
        "district_master": [("0101001", "COSTA", "RÍO", "PUENTE")],
        "landing_lines": [
            (path, line_no, line)
            for path in ("bd_cliente.CSV", "old/BD_CLIENTE.csv")
            for line_no, line in enumerate(landing_lines, 1)
        ],
    }
    data_dir = write_tables(tmp_path_factory.mktemp("book"), tables)
    queries = discover_queries()

    def run_query(name):
        return name, queries[name](spark, data_dir).filter(EXAMPLES[name][0]).collect()

    return dict(map_concurrently(spark, EXAMPLES, run_query))


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_hand_calculated_values(results, name):
    assert_same_rows(results[name], EXAMPLES[name][1])


def test_frequent_bundles_require_at_least_two_individual_customers(spark, tmp_path):
    baskets = {"a": "123", "b": "123", "c": "124", "d": "4", "company": "14"}
    customer_rows = [
        {"customer_id": customer_id, "sex": "X" if customer_id == "company" else "F"}
        for customer_id in baskets
    ]
    policy_rows = [
        {"customer_id": customer_id, "product_code": code}
        for customer_id in baskets
        for code in baskets[customer_id]
    ]
    feed_rows = zip(FEEDS, (customer_rows, policy_rows, customer_rows))
    tables = {
        feed.history: history(spark, feed, *rows).collect() for feed, rows in feed_rows
    }
    data_dir = write_tables(tmp_path, tables)
    assert sorted(
        discover_queries()["frequent_product_bundles"](spark, data_dir).collect()
    ) == [
        ("1+2", 2, 3, 0.75),
        ("1+2+3", 3, 2, 0.5),
        ("1+3", 2, 2, 0.5),
        ("2+3", 2, 2, 0.5),
    ]
