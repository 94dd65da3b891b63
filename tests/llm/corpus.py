"""Small synthetic corpora and brute-force reference implementations of the operators."""

import random
import re
from collections import defaultdict
from fractions import Fraction

DOCUMENT_SCHEMA = "doc_id long, text string"
# Null, empty and blank texts, unusual whitespace, non-BMP characters, and one very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "no\u00a0break \u2003wide\x1cgap",
    "\U0001f6d2 é\x00\x0bÄ\x0c",
    "x" * 70_000,
]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng, count, vocabulary=5000):
    return [
        f"w{rng.randrange(vocabulary)}" + "é" * rng.randrange(7) for _ in range(count)
    ]


def join_with_random_whitespace(rng, tokens):
    return "".join(
        word + rng.choice([" ", " ", " ", "\n", "  ", "\t\r\n"]) for word in tokens
    )


def apply_random_edits(rng, tokens, num_edits):
    tokens = list(tokens)
    for _ in range(num_edits):
        pos = rng.randrange(len(tokens))
        tokens[pos : pos + rng.randrange(2)] = generate_words(rng, rng.randrange(2))
    return tokens


def generate_near_duplicate_corpus(seed, size=120):
    """Generate duplicates, chained edits, shared passages and periodic texts, with random positive and negative ids."""
    rng = random.Random(seed)
    passages = [generate_words(rng, count) for count in (49, 50, 51, 80, 130)] + [
        ["ha"] * 70,
        generate_words(rng, 7) * 12,
    ]
    texts = [generate_words(rng, 150)]
    while len(texts) < size:
        draw = rng.random()
        source_text = rng.choice(texts)
        if draw < 0.1:
            texts.append(source_text)
        elif draw < 0.5:
            texts.append(apply_random_edits(rng, source_text, rng.randrange(1, 5)))
        else:
            parts = (
                rng.choice(
                    [generate_words(rng, rng.randrange(1, 60)), rng.choice(passages)]
                )
                for _ in range(3)
            )
            texts.append([word for part in parts for word in part])
    texts = [
        join_with_random_whitespace(rng, tokens) for tokens in texts
    ] + EDGE_CASE_TEXTS * 2
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


def brute_force_substring_dedup(rows, width=50):
    """Map each id to its word count and the words not covered by any window seen in an earlier document."""
    seen, result = set(), {}
    for doc_id, text in sorted(dict(rows).items()):
        tokens = words(text)
        windows = [
            tuple(tokens[start : start + width])
            for start in range(len(tokens) - width + 1)
        ]
        covered = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(width)
        }
        result[doc_id] = len(tokens), [
            word for pos, word in enumerate(tokens) if pos not in covered
        ]
        seen.update(windows)
    return result


def brute_force_similarity_components(rows, width, similarity):
    """Compare all pairs and map each id to its shingle count, the smallest id in its component and its link count."""
    shingle_sets = {}
    neighbors = defaultdict(set)
    threshold = Fraction(str(similarity))
    for doc_id, text in rows:
        tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        shingle_sets[doc_id] = {
            tuple(tokens[start : start + width])
            for start in range(max(len(tokens) - width + 1, bool(tokens)))
        }
    for a, set_a in shingle_sets.items():
        for b, set_b in shingle_sets.items():
            if (
                a < b
                and set_a
                and (overlap := len(set_a & set_b))
                >= threshold * (len(set_a) + len(set_b) - overlap)
            ):
                neighbors[a].add(b)
                neighbors[b].add(a)
    component_ids = brute_force_connected_components(
        (a, b) for a in neighbors for b in neighbors[a]
    )
    return {
        doc_id: (
            len(shingles),
            component_ids.get(doc_id, doc_id),
            len(neighbors[doc_id]),
        )
        for doc_id, shingles in shingle_sets.items()
    }


def brute_force_connected_components(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def collect_by_doc_id(df, *columns):
    return {row[0]: tuple(row[1:]) for row in df.select("doc_id", *columns).collect()}
