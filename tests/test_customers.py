"""Test the customer dimension and cohorts on small inputs with hand-calculated expected results."""

from __future__ import annotations

from datetime import date

import pytest

from tests.shop import collect_sorted_rows
from tillhouse.analytics.cohorts import compute_lifetime_value
from tillhouse.model.customers import dim_customer
from tillhouse.operators.control import create_small_table

JANUARY = date(2026, 1, 1)
APRIL = date(2026, 4, 1)


@pytest.fixture(scope="module")
def tables(spark):
    """Return the customers and purchases DataFrames.

    April 1 is 90 days after January 1. Customer 3 has no customer record; customer 4 has no purchases.
    """
    customers = [(1, "Ana", "HOME"), (2, "Bo", "HOME"), (4, "Cy", "HOME")]
    purchases = [(1, JANUARY, 10.0), (1, date(2026, 1, 2), 5.0), (2, JANUARY, 1.0)]
    purchases += [(2, APRIL, 6.0), (2, APRIL, -2.0), (3, APRIL, 7.0)]
    return (
        create_small_table(
            spark, customers, "customer_id bigint, customer_name string, segment string"
        ),
        create_small_table(
            spark, purchases, "customer_id bigint, order_date date, amount double"
        ),
    )


def test_customer_is_at_risk_when_inactivity_exceeds_longest_purchase_gap(tables):
    assert collect_sorted_rows(dim_customer(*tables)) == [
        (1, "Ana", "HOME", 2, 15, 5, 10, JANUARY, date(2026, 1, 2), 1, True),
        (2, "Bo", "HOME", 3, 5, 4, 1, JANUARY, APRIL, 90, False),
        (3, None, None, 1, 7, 7, 0, APRIL, APRIL, None, False),
        (4, "Cy", "HOME", 0, 0, 0, 0, None, None, None, False),
    ]


def test_cohort_lifetime_value_includes_months_without_purchases(tables):
    assert collect_sorted_rows(compute_lifetime_value(*tables)) == [
        (None, APRIL, 0, 1, 1, 1, 7, 1, 7),
        ("HOME", JANUARY, 0, 2, 2, 3, 16, 1, 8),
        ("HOME", JANUARY, 1, 2, 0, 0, 0, 0, 8),
        ("HOME", JANUARY, 2, 2, 0, 0, 0, 0, 8),
        ("HOME", JANUARY, 3, 2, 1, 2, 4, 0.5, 10),
    ]
