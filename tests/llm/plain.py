"""Plain Python versions of the operators, for small tables."""

import re
from collections import Counter, defaultdict
from math import log

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def similar(docs, shingle=3, percent=90):
    """(id, set size, smallest id that links of ``percent`` reach) of each document."""
    words = [SPACED.findall((t or "").translate(LOWER)) for _, t in docs]
    sets = [set(zip(*(w[i:] for i in range(shingle)))) if len(w) >= shingle else {tuple(w)} - {()} for w in words]
    group = list(range(len(docs)))
    listed = defaultdict(list)
    for i, s in enumerate(sets):
        common = Counter(j for x in s for j in listed[x])
        for j, n in common.items():
            if 100 * n >= percent * (len(s) + len(sets[j]) - n) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
        for x in s:
            listed[x].append(i)
    least = {g: min(d[0] for d, other in zip(docs, group) if other == g) for g in set(group)}
    return sorted((d[0], len(s), least[g]) for d, s, g in zip(docs, sets, group))


def benchmark_hits(docs, items):
    """(id, words, words inside item windows, sorted item ids) of each document."""
    windows, lengths = defaultdict(set), set()
    for item, text in items:
        w = ALPHANUMERIC.findall((text or "").translate(LOWER))
        k = min(10, len(w))
        for i in range(len(w) - k + 1 if k else 0):
            windows[tuple(w[i:i + k])].add(str(item))
            lengths.add(k)
    for key, text in docs:
        w = ALPHANUMERIC.findall((text or "").translate(LOWER))
        found = [(i, k, windows[x]) for k in lengths for i in range(len(w) - k + 1) if (x := tuple(w[i:i + k])) in windows]
        yield key, len(w), len({j for i, k, _ in found for j in range(i, i + k)}), sorted({item for *_, ids in found for item in ids})


def quality_counts(text):
    """Words, their characters, symbols, repeated lines, words in repeated windows."""
    text = text or ""
    w = SPACED.findall(text)
    n = Counter(zip(w, w[1:], w[2:]))
    repeated = {j for i in range(len(w) - 2) if n[tuple(w[i:i + 3])] > 1 for j in range(i, i + 3)}
    lines = [line for line in text.split("\n") if SPACED.search(line)]
    return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def without_repeats(docs, window=13):
    """(key, words, removed words, kept text) of each document; keys differ."""
    words = {key: SPACED.findall(text or "") for key, text in docs}
    first = {}
    for key in sorted(words):
        for i in range(len(words[key]) - window + 1):
            first.setdefault(tuple(words[key][i:i + window]), key)
    for key, w in words.items():
        gone = {j for i in range(len(w) - window + 1) if first[tuple(w[i:i + window])] < key for j in range(i, i + window)}
        yield key, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)


def collocations(docs, min_count, longest=5):
    """(language, phrase, count, left and right count, words, score) of each phrase that is not always inside a longer one."""
    found, words = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(w)
            found[lang].update(tuple(w[i:i + k]) for k in range(1, longest + 1) for i in range(len(w) - k + 1))
    for lang, f in found.items():
        frequent = [x for x in f if len(x) > 1 and f[x] >= min_count]
        inside = {x[i:i + k] for x in frequent for k in range(2, len(x)) for i in range(len(x) - k + 1) if f[x[i:i + k]] == f[x]}
        for x in set(frequent) - inside:
            score, k = min((1000 * f[x] * words[lang] // (f[x[:k]] * f[x[k:]]), k) for k in range(1, len(x)))
            yield lang, " ".join(x), f[x], f[x[:k]], f[x[k:]], words[lang], score


def trie(convs):
    """(conv_id, depth, parent's conv_id, members, children, leaves, saved characters, ids that end here) of each node.

    ``convs`` maps an id to its list of (role, text).
    """
    members = defaultdict(list)
    for conv, turns in sorted(convs.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children, leaves, saved = Counter(), Counter(), Counter()
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs_here in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(convs_here) - 1) * len(node[-1][1]) if node else 0
    for node, ids in members.items():
        yield ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), children[node], leaves[node], saved[node], [c for c in ids if len(convs[c]) == len(node)]


def backoff_scores(docs, backoff=0.4):
    """(key, log score) of each document by the words and word pairs of all others."""
    words = {key: SPACED.findall((text or "").translate(LOWER)) for key, text in docs}
    singles, pairs = Counter(), Counter()
    for w in words.values():
        singles.update(w)
        pairs.update(zip(w, w[1:]))
    for key, w in words.items():
        own, own_pairs, others = Counter(w), Counter(zip(w, w[1:])), max(1, singles.total() - len(w))
        score = 0.0
        for before, word in zip([None, *w], w):
            follows = (pairs[before, word] - own_pairs[before, word]) / max(1, singles[before] - own[before]) if before is not None else 0
            alone = max(singles[word] - own[word], 0.5) / others
            score += log(min(follows, 1) if follows > 0 else alone * (1 if before is None else backoff))
        yield key, score
