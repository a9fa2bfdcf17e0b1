"""Benchmark questions asked again with other values; the questions are made up for the tests."""

import pytest

from .test_operators import leaks_of

ITEM = (
    "Every morning Marta sells {} loaves of rye bread at the market near the old bridge, and in the evening Marta bakes {} cakes for the school "
    "canteen. If every loaf brings two coins and every cake brings three coins, how much money does {} take home after a whole day of work"
)


@pytest.mark.parametrize("values, found", [
    ((5, 5, "Marta"), True),
    ((5, 7, "Marta"), True),
    ((9, 7, "Marta"), True),
    ((9, 7, "Piotr"), False),
])
def test_numbers_may_part_and_names_may_not(spark, values, found):
    text = "Today we practise. " + ITEM.format(*values) + " and why?"
    assert bool(leaks_of(spark, [ITEM.format(5, 5, "Marta")], [text])) == found


def test_a_few_contradictions_cost_their_windows_only(spark):
    item = ITEM.format(5, 5, "Marta").replace("two coins", "5 coins").replace("three coins", "5 coins") + " if 8 guests and 9 friends and 6 children and 3 dogs come along"
    text = item.replace("cake brings 5 coins", "cake brings 6 coins")
    assert leaks_of(spark, [item], [text])


def test_the_same_words_in_another_order_are_no_copy(spark):
    words = ITEM.format(5, 5, "Marta").split()
    assert not leaks_of(spark, [" ".join(words)], [" ".join(words[::-1])])
