"""Dialogues that continue in several parts against their whole rendering."""

from __future__ import annotations

import re

from tillroll.llm.perspectives import render_perspectives


def test_later_parts_open_with_the_system_turns_before_them(spark):
    # Made-up chat turns; the system speaks at 0, 1, 5, 6 and 13, at 6 as at 0.
    system = {0: "Be kind.", 1: "Be brief.", 5: "Use metres.", 6: "Be kind.", 13: "Say goodbye."}
    turns = [(c, i, "system" if i in system else ("ann", "bob")[i % 2], system.get(i, f"turn {i}")) for c in (7, None) for i in range(18)]
    turns += [(8, 0, "system", "Be kind."), (8, 1, "ann", "hello")]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    whole = {(r.conv_id, r.perspective): r for r in render_perspectives(table).collect()}
    parts = {(r.conv_id, r.perspective, r.part): r for r in render_perspectives(table, turns_per_part=4).collect()}
    assert len(whole) == 5 and len(parts) == 2 * 2 * 5 + 1
    heads = [[], [0, 1], [1, 5, 6], [1, 5, 6], [1, 5, 6, 13]]
    for (conv, speaker), r in whole.items():
        said = re.findall(r"<\|im_start\|>.*?<\|im_end\|>\n", r.text, re.S)
        learnt = []
        for part in range(-(-len(said) // 4)):
            own = parts[conv, speaker, part]
            turns_here = said[4 * part : 4 * part + 4]
            assert own.text == "".join([said[i] for i in heads[part]] + turns_here)
            assert (own.n_turns, own.n_repeated) == (len(turns_here), len(heads[part]))
            learnt += [own.text[a:b] for a, b in own.loss_spans]
        assert learnt == [r.text[a:b] for a, b in r.loss_spans]
        assert (r.n_turns, r.n_repeated) == (len(said), 0)
