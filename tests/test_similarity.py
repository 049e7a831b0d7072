"""String similarity kernels against the standard library and a dynamic-programming LCS."""

from difflib import SequenceMatcher

from hypothesis import given, settings
from hypothesis import strategies as st

from procura.functions.similarity import lcs_length, lcs_ratio_value, sequence_ratio_value


def lcs_dp(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b):
            cur.append(prev[j] + 1 if ca == cb else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="abcé -", max_size=70), st.text(alphabet="abcé -", max_size=70))
def test_lcs_matches_dynamic_programming(a, b):
    assert lcs_length(a, b) == lcs_dp(a, b)


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="abc d", max_size=40), st.text(alphabet="abc d", max_size=40))
def test_sequence_ratio_is_difflib_without_junk_heuristic(a, b):
    assert sequence_ratio_value(a, b) == SequenceMatcher(None, a, b, autojunk=False).ratio()


def test_edge_values():
    assert sequence_ratio_value("", "") == 1.0
    assert lcs_ratio_value("", "") == 1.0
    assert sequence_ratio_value(None, "x") == 0.0
    assert lcs_ratio_value("x", None) == 0.0
    # The sequence ratio is asymmetric.
    assert sequence_ratio_value("tide", "diet") == 0.25
    assert sequence_ratio_value("diet", "tide") == 0.5
    assert lcs_ratio_value("ab cd", "ab cd") == 1.0
