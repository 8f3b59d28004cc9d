"""Brute-force reference implementations that give exact results on inputs small enough for all-pairs comparison."""

import re
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import groupby

import xxhash

Document = tuple[int | None, str | None]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def find_runs(flags: Sequence[bool]) -> list[tuple[int, int]]:
    runs = (
        list(run)
        for flagged, run in groupby(range(len(flags)), flags.__getitem__)
        if flagged
    )
    return [(run[0], run[-1] + 1) for run in runs]


def fingerprint(text: str | None) -> int:
    tokens = words(lower_ascii(text))
    shingles = [
        " ".join(tokens[i : i + 3])
        for i in range(max(len(tokens) - 2, min(len(tokens), 1)))
    ]
    hash_bits = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(hash_bits)] for column in zip(*hash_bits)
        ),
        2,
    )


def fingerprint_groups(fingerprints: Sequence[int], radius: int) -> list[set[int]]:
    unvisited, components = set(fingerprints), []
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbors = {
                candidate
                for candidate in unvisited
                if ((node ^ candidate) % 2**64).bit_count() <= radius
            }
            unvisited -= neighbors
            component += neighbors
        components.append(set(component))
    return components


def near_duplicates(docs: Sequence[Document]) -> list[tuple]:
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in docs]
    rows = []
    for group in fingerprint_groups([simhash for _, simhash in fingerprints], 3):
        members = [
            (doc_id, simhash) for doc_id, simhash in fingerprints if simhash in group
        ]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        rows += [(doc_id, f"{simhash:016x}", min_doc_id) for doc_id, simhash in members]
    return rows


def source_targets(
    sizes: Mapping, weights: Mapping, budget_fraction: float = 1.0, max_repeats: int = 3
) -> dict:
    targets, uncapped = dict.fromkeys(sizes, 0.0), {
        source for source in sizes if weights.get(source, 0) > 0
    }
    budget = budget_fraction * sum(sizes.values())
    while uncapped:
        targets |= {
            source: budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        caps = {source: max_repeats * sizes[source] for source in uncapped}
        if not (
            caps := {
                source: cap for source, cap in caps.items() if targets[source] > cap
            }
        ):
            break
        targets, uncapped, budget = (
            targets | caps,
            uncapped - caps.keys(),
            budget - sum(caps.values()),
        )
    return targets


def text_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_count = len(
        {
            i + j
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for j in range(3)
        }
    )
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    is_rejected = len(tokens) < 50 or 100 * repeated_count > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_count,
        is_rejected,
    )


def contamination(
    docs: Sequence[Document], benchmark_items: Sequence[tuple], ngram_size: int = 10
) -> list[tuple]:
    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    ngram_index: dict[tuple[str, ...], set] = {}
    for item_id, text in benchmark_items:
        tokens = tokenize(text)
        for i in range(max(len(tokens) - ngram_size + 1, min(len(tokens), 1))):
            ngram_index.setdefault(tokens[i : i + ngram_size], set()).add(item_id)

    rows, sizes = [], set(map(len, ngram_index))
    for doc_id, text in docs:
        tokens, item_ids = tokenize(text), set()
        match_mask = [False] * len(tokens)
        for size in sizes:
            for i in range(len(tokens) - size + 1):
                if tokens[i : i + size] in ngram_index:
                    item_ids |= ngram_index[tokens[i : i + size]]
                    match_mask[i : i + size] = [True] * size
        rows.append(
            (
                doc_id,
                len(tokens),
                find_runs(match_mask),
                sorted(map(str, item_ids - {None})),
            )
        )
    return rows


def repeated_spans(docs: Sequence[Document], length: int = 50) -> list[tuple]:
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    min_doc_id_by_span: dict[bytes, int] = {}
    for doc_id, data in sorted(doc for doc in encoded_docs if doc[0] is not None):
        for i in range(len(data) - length + 1):
            min_doc_id_by_span.setdefault(data[i : i + length], doc_id)

    rows = []
    for doc_id, data in encoded_docs:
        drop_mask = [False] * len(data)
        for i in range(len(data) - length + 1):
            if doc_id is not None and min_doc_id_by_span[data[i : i + length]] < doc_id:
                drop_mask[i : i + length] = [True] * length
        rows.append(
            (
                doc_id,
                find_runs(drop_mask),
                bytes(byte for byte, drop in zip(data, drop_mask) if not drop),
            )
        )
    return rows
