"""Credentials whose parts stand far apart, and the time that long texts take."""

from __future__ import annotations

import random
import re
import time

from tillroll.llm.credentials import KINDS, _endpoints, find_credentials

KEY = "Zk3vQ9xLm2Rt7YpWc5Ns8BdH"  # made up for the test


def kinds(text: str) -> list[str]:
    return [KINDS[kind] for _, kind, _ in find_credentials(text)]


def test_parts_of_one_settings_block_are_joined_however_long_it_is():
    # A made-up settings block.
    filler = "".join(f"option_{i} = on\n" for i in range(200))
    assert kinds(f"username = maria\n{filler}value = {KEY}\n") == ["identity", "key"]
    assert kinds(f"value = {KEY}\n{filler}host = db.example.org:5432\n") == ["key", "endpoint"]
    assert kinds(f"username = maria\n\nvalue = {KEY}\n") == []


def test_endpoints_equal_one_plain_pattern():
    pattern = re.compile(r"(?:[a-z][a-z0-9+.-]*://[^\s\"'<>]+|(?<![\w.])[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+:[0-9]{2,5}(?![0-9]))")
    draw, some = random.Random(6), 0
    for _ in range(30_000):
        text = "".join(draw.choices(["a", "B", "7", ".", "x-y", ":", "/", "://", ":80", " ", '"', "x.y"], k=draw.randrange(3, 12)))
        expected = [m.span() for m in pattern.finditer(text)]
        assert _endpoints(text) == expected, text
        some += len(expected)
    assert some > 4000


def test_long_texts_take_time_in_proportion():
    # Made-up texts without any white space, each about a million characters.
    for text in ("0123456789abcdef" * 65_536, "[" + ",".join(str(i * 0.37) for i in range(110_000)) + "]", "a-" * 500_000, "-a.b" * 250_000):
        start = time.monotonic()
        find_credentials(text)
        assert time.monotonic() - start < 3
