"""Recommendations and linked ids on small tables written by hand."""

from __future__ import annotations

import pytest

from aerotag.operators import merge, recommend
from helpers import rows


@pytest.fixture
def baskets(spark):
    def make(bought):
        """Baskets of {user: products}, each product bought twice."""
        lines = [(f"{u}-{p}", p) for u, products in bought.items() for p in products] * 2
        orders = [(f"{u}-{p}", u, 5.0) for u, products in bought.items() for p in products]
        details = spark.createDataFrame(lines, "order_no string, pro_code string")
        return recommend.user_baskets(details, spark.createDataFrame(orders, "order_no string, user_id long, actual_amount double"))

    return make


def test_buyers_of_both_products_are_counted(baskets):
    got = recommend.product_recommendations(baskets({1: "AB", 2: "ABC", 3: "AD", 4: ["A "], 5: "E"}))
    assert rows(got) == sorted([
        (1, 1, "C", 2), (1, 2, "D", 1),
        (2, 1, "D", 1),
        (3, 1, "B", 2), (3, 2, "C", 1),
    ], key=repr)
    assert rows(recommend.product_recommendations(baskets({1: "AB", 3: "AD", 6: "AC"}), k=1)) == [(1, 1, "C", 1), (3, 1, "B", 1), (6, 1, "B", 1)]


def test_an_agency_that_bought_everything(baskets):
    products = [f"{i:03}" for i in range(120)]
    got = recommend.product_recommendations(baskets({1: products, 2: products[:1], 3: products[:1], 4: products[5:7]}))
    assert got.where("user_id = 1").count() == 0
    assert [(r["rank"], r.pro_code, r.score) for r in got.where("user_id = 3").orderBy("rank").collect()] == [(i, f"{i:03}", 1) for i in range(1, 11)]


def test_links_join_ids_however_long_the_chain(spark):
    chain = [(i, i + 1) if i % 2 else (i + 1, i) for i in range(100, 160)]
    links = [*chain, *chain[:5], (1, 2), (3, 2), (7, 7), (8, None), (None, 9), *((500, i) for i in range(501, 540))]
    got = merge.linked_users(spark.createDataFrame(links, "user_id long, same_user_id long")).collect()
    expected = {i: 100 for i in range(100, 161)} | {1: 1, 2: 1, 3: 1, 7: 7} | {i: 500 for i in range(500, 540)}
    assert {r.user_id: r.person_id for r in got} == expected and len(got) == len(expected)
