"""Plain-Python versions of the text operators, for small tables."""

from __future__ import annotations

import hashlib
import re
import struct
import zlib
from collections import Counter, defaultdict

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
VISIBLE = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def quality(text):
    text = text or ""
    words, seen, repeated_lines = VISIBLE.findall(text), set(), 0
    for line in text.split("\n"):
        if VISIBLE.search(line):
            repeated_lines += line in seen
            seen.add(line)
    runs = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    count, cover = Counter(runs), set()
    for k, run in enumerate(runs):
        if count[run] > 1:
            cover.update(range(k, k + 8))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines, len(cover),
            len(words) < 20 or 100 * len(cover) > 30 * len(words))


def near_duplicates(rows, percent):
    """{(doc_id, set size, component, kept)} by comparing all pairs."""
    sets = {}
    for i, text in rows:
        words = VISIBLE.findall((text or "").translate(LOWER))
        sets[i] = frozenset(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    holders, common = defaultdict(list), Counter()
    for i, s in sets.items():
        for x in s:
            holders[x].append(i)
    for own in holders.values():
        common.update((a, b) for k, a in enumerate(own) for b in own[k + 1:])
    for (a, b), n in common.items():
        if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n):
            x, y = find(a), find(b)
            root[max(x, y)] = min(x, y)
    return {(i, len(sets[i]), find(i), find(i) == i) for i in sets}


def contamination(rows, items):
    windows = defaultdict(set)
    for item, text in items:
        words = ALPHANUMERIC.findall((text or "").translate(LOWER))
        size = min(10, len(words))
        for k in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[k:k + size])].add(item)
    for i, text in rows:
        words, hit, found = ALPHANUMERIC.findall((text or "").translate(LOWER)), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    found |= windows[tuple(words[k:k + size])]
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        yield i, len(words), len(hit), len(found), digest, bool(hit)


def licenses(text, names):
    words, at, labels = ALPHANUMERIC.findall((text or "").translate(LOWER)), [], set()
    for label, phrase in names:
        phrase = phrase.split()
        for k in range(len(words) - len(phrase) + 1):
            if words[k:k + len(phrase)] == phrase:
                at.append(k)
                labels.add(label)
    return len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted(labels))


def without_repeated_lines(rows):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(i)
    last = {k: max(v) for k, v in holders.items() if len(v) >= 3}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if last.get(key(line), i) == i]
        yield i, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()


def token_stream(rows, tokenizer, end_id=2):
    start = 0
    for i, text in sorted(rows):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [end_id]
        yield i, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        start += len(ids)


def alignment(rows, a, b, alphabet):
    """Whole texts by tokenizers ``a`` and ``b``, merged token by token."""
    spelled = {i: bytes(alphabet.get(c, 63) for c in token) for token, i in a.get_vocab().items()}
    piece = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("\u2581", " ").encode()
    docs, count, top = [], Counter(), Counter()
    for i, text in rows:
        x = a.encode(" " + text, add_special_tokens=False).ids if text else []
        y = b.encode(text) if text else []
        left, right = [spelled[k] for k in x], [piece(k) for k in y]
        if not text or not b"".join(left) == b"".join(right) == (" " + text).encode():
            x = y = []
        links, groups, own, j, k, at, to = [], [], ([], []), 0, 0, 0, 0
        while j < len(x):
            links.append((x[j], y[k]))
            a_end, b_end = at + len(left[j]), to + len(right[k])
            if a_end <= b_end:
                own[0].append(x[j])
                j, at = j + 1, a_end
            if b_end <= a_end:
                own[1].append(y[k])
                k, to = k + 1, b_end
            if a_end == b_end:
                groups.append("|".join(",".join(map(str, ids)) for ids in own))
                own = ([], [])
        count.update(links)
        docs.append((i, len(x), len(y), groups, links))
    for (_, y), n in count.items():
        top[y] = max(top[y], n)
    for i, n, m, groups, links in docs:
        yield (i, n, m, len(groups), len(links), sum(count[p] == top[p[1]] for p in links), sum(count[p] for p in links),
               hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")


def spelling_variants(counts):
    """(word, form, root, n, n_near, form_n) by comparing all pairs."""
    def near(x, y):
        x, y = sorted((x, y), key=len)
        same = next((k for k, (c, d) in enumerate(zip(x, y)) if c != d), len(x))
        return x != y and x[same + (len(x) == len(y)):] == y[same + 1:]

    form, facts = {}, {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        if best and counts[best] >= 10 * n:
            form[word] = best
        facts[word] = (n, len(others), counts[best] if word in form else None)
    for word, own in facts.items():
        root = word
        while root in form:
            root = form[root]
        yield word, form.get(word), root, *own
