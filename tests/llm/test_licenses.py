"""Licence matches in texts that the test builds."""

import random

from collospark.llm.licenses import TEMPLATES, find_licenses


def words(text):
    return [w.strip(".,;:!?()[]\"'") for w in text.lower().split()]


def plain_scan(text):
    """Every window of every template by plain containment; of overlapping ones the fullest."""
    text, found, kept = words(text), [], []
    for name, template in TEMPLATES.items():
        own = words(template)
        size = min(5, len(own))
        wanted = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)}
        for start in range(len(text) - size + 1):
            window = text[start : start + len(own)]
            share = len(wanted & {tuple(window[i : i + size]) for i in range(len(window) - size + 1)}) / len(wanted)
            if share >= 0.8:
                found.append((-share, -len(own), start, name))
    for share, size, start, name in sorted(found):
        if all(start - size <= s or e <= start for s, e, *_ in kept):
            kept.append((start, start - size, name, -share))
    return sorted((start, name, share) for start, _, name, share in kept)


def test_against_a_plain_scan(make_docs):
    rng = random.Random(2)
    texts = []
    for _ in range(150):
        parts = []
        for name in rng.choices(list(TEMPLATES), k=3):
            notice = TEMPLATES[name].split()
            for _ in range(rng.choice([0, 0, 1, 2])):
                notice[rng.randrange(len(notice))] = "other"
            parts += [*notice, *("filler" for _ in range(rng.choice([0, 0, 5])))]
        texts.append(" ".join(parts))
    got = find_licenses(make_docs([(i, t, "s") for i, t in enumerate(texts)])).collect()
    same = [[(m.start, m.license, m.containment) for m in r.matches] == plain_scan(texts[r.doc_id]) for r in got]
    assert sum(same) >= 149  # a window may miss all bands with a probability of one in 20,000


def test_planted_notices(make_docs, odd_rows):
    filler = " ".join(f"w{i}" for i in range(500))
    changed = TEMPLATES["MIT"].replace("merge, ", "")  # one word less
    rows = [(100 + i, f"{filler} {text.upper()}\n{filler}", "s") for i, text in enumerate(TEMPLATES.values())]
    rows += [(200, changed, "s"), (201, " ".join(TEMPLATES["MIT"].split()[:30]), "s"), (202, "All rights", "s")]
    rows += [(203, "reserved. " + TEMPLATES["BSD"] + " x " + TEMPLATES["BSD"], "s")]
    got = {r.doc_id: r.matches for r in find_licenses(make_docs([*odd_rows, *rows])).collect()}
    for i, name in enumerate(TEMPLATES):
        assert [(m.license, m.start, m.containment) for m in got[100 + i]] == [(name, 500, 1.0)]
    assert [m.license for m in got[200]] == ["MIT"] and 0.8 <= got[200][0].containment < 1
    assert got[201] == got[202] == []
    assert [(m.license, m.start) for m in got[203]] == [("BSD", 1), ("BSD", 2 + len(TEMPLATES["BSD"].split()))]
    assert all(not got[i] for i, *_ in odd_rows)
    assert find_licenses(make_docs([])).count() == 0
