"""The comparison with reference SQL is exact for all but doubles."""

from decimal import Decimal

from tests.compare import diff


def test_integers_and_decimals_are_compared_exactly():
    for one, other in [(64500, 64510), (10000, 10001), (Decimal("0.00001"), Decimal("0.00019"))]:
        assert diff([(one,)], [(other,)]) == ([diff([(one,)], [])[0][0]], [diff([(other,)], [])[0][0]])
    assert diff([(5,), (Decimal("1.50"),)], [(Decimal(5),), (Decimal("1.5"),)]) == ([], [])


def test_doubles_may_differ_in_noise():
    assert diff([(0.1 + 0.2,)], [(0.3,)]) == ([], [])
    assert diff([(1.5,)], [(1.6,)]) != ([], [])
