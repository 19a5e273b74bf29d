"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import itertools
import math
import random
import re
import time

import pyarrow as pa
import pytest

from reelrank.llm.automata import learn_automaton
from tests.llm.samples import documents

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
EDGE_CASE_TEXTS = [
    f'😀 Token = "{"ab12" * 10}" and API_KEY: short, ApiKey\'=\'long-enough',
    "token: token: abcdefgh password=secret=abcdef",
    f"xAKIA{'A1' * 8}AKIA AKIA{'B' * 15} {'f' * 23} {'0' * 24}G",
    "ſecret=abcdefgh to\u212aen=abcdefgh passwd\t=abcdefgh",
]


def find_expected_spans(text: str) -> list[tuple[int, int, str, int]]:
    spans = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, flags, group, min_length) in enumerate(
            [
                ("assign", ASSIGNMENT_PATTERN, re.I | re.A, 2, 6),
                ("access", "AKIA[A-Z0-9]+", 0, 0, 20),
                ("hex", "[0-9a-f]+", 0, 0, 24),
            ]
        )
        for match in re.finditer(pattern, text, flags)
        if len(match[group]) >= min_length
    ]
    return sorted(spans)


def test_state_merging_recovers_small_automaton():
    rng = random.Random(1)
    examples = ["x" + "ab" * int(rng.expovariate(0.5)) + "y" for _ in range(2000)]
    automaton = learn_automaton(examples)
    assert len(automaton.states) == 4
    assert automaton.log_likelihood("x" + "ab" * 100 + "y") > -math.inf
    assert automaton.log_likelihood("xaay") == -math.inf
    strings = ("x" + "ab" * n + "y" for n in range(100))
    assert sum(
        math.exp(automaton.log_likelihood(string)) for string in strings
    ) == pytest.approx(1)


def test_long_run_of_one_symbol_merges_into_loop():
    assert len(learn_automaton(f"{'0' * 400}{n:x}" for n in range(300)).states) < 30
