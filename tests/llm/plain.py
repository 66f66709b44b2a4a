"""Brute-force reference implementations of the operators."""

import hashlib
import itertools
import math
import re
from collections import Counter, defaultdict

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"


def lowercase_ascii(text):
    return (text or "").encode().lower().decode()


def tokenize_alphanumeric(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def tokenize_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words, n):
    """Return the word n-grams. A non-empty input shorter than ``n`` gives one shorter n-gram."""
    return [
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    ]


def runs(positions):
    sorted_positions = sorted(positions)
    starts = [pos for pos in sorted_positions if pos - 1 not in positions]
    return list(
        zip(starts, [pos + 1 for pos in sorted_positions if pos + 1 not in positions])
    )


def find_license_mentions(text):
    license_labels = {
        "gnu general public license": "gpl",
        "apache license": "apache",
        "cc by": "cc-by",
        "mit license": "mit",
    }
    words = tokenize_alphanumeric(text)
    return [
        (start, label)
        for start in range(len(words))
        for name, label in license_labels.items()
        if words[start : start + name.count(" ") + 1] == name.split()
    ]


def compute_text_metrics(text):
    words = tokenize_whitespace(text)
    lines = [line for line in (text or "").split("\n") if tokenize_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, x in enumerate(trigrams)
        if counts[x] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def find_near_duplicate_groups(rows, shingle_size=5, threshold_percent=80):
    shingles = [
        set(word_ngrams(tokenize_whitespace(lowercase_ascii(text)), shingle_size))
        for _, text in rows
    ]
    labels = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        overlap = len(shingles[i] & shingles[j])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingles[i]) + len(shingles[j]) - overlap
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    ids_by_group = defaultdict(list)
    for (doc_id, _), group in zip(rows, labels):
        ids_by_group[group] += [] if doc_id is None else [doc_id]
    return [
        (row[0], len(x), min(ids_by_group[g], default=None))
        for row, x, g in zip(rows, shingles, labels)
    ]


def remove_repeated_spans(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        x[i : i + window] for x in texts for i in range(len(x) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        starts = {
            i for i in range(len(text) - window + 1) if counts[text[i : i + window]] > 1
        }
        removed = {
            i for start, end in runs(starts) for i in range(start, end - 1 + window)
        }
        yield doc_id, len(text), runs(removed), bytes(
            x for i, x in enumerate(text) if i not in removed
        )


def contamination(rows, items, window=10):
    ids_by_phrase = defaultdict(set)
    for item_id, text in items:
        for phrase in word_ngrams(tokenize_alphanumeric(text), window):
            ids_by_phrase[phrase] |= set() if item_id is None else {str(item_id)}
    lengths = {len(phrase) for phrase in ids_by_phrase}
    for doc_id, text in rows:
        words = tokenize_alphanumeric(text)
        matched_positions = set()
        matched_ids = set()
        for start, length in itertools.product(range(len(words)), lengths):
            if (phrase := tuple(words[start : start + length])) in ids_by_phrase:
                matched_positions |= set(range(start, start + len(phrase)))
                matched_ids |= ids_by_phrase[phrase]
        yield doc_id, len(words), len(matched_positions), runs(
            matched_positions
        ), sorted(matched_ids)


def remove_shared_lines(rows):
    docs_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in lowercase_ascii(text).split("\n"):
            docs_by_line[line.strip(ASCII_WHITESPACE)].add((doc_id is None, doc_id))
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        keys = [lowercase_ascii(line).strip(ASCII_WHITESPACE) for line in lines]
        kept_lines = [
            x
            for x, key in zip(lines, keys)
            if len(key) < 10 or min(docs_by_line[key])[1] == doc_id
        ]
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


def find_high_confidence_pii(text):
    def reversed_digits(value):
        return [int(char) for char in reversed(value) if char.isdigit()]

    def is_card_number(value):
        luhn_sum = sum(
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(reversed_digits(value))
        )
        return 16 <= len(reversed_digits(value)) <= 19 and luhn_sum % 10 == 0

    detectors = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        ("ip", r"[0-9]+(\.[0-9]+){3}", lambda x: max(map(float, x.split("."))) <= 255),
        ("card", r"[0-9]([ -]?[0-9])+", is_card_number),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda x: 8 <= len(reversed_digits(x)) <= 15,
        ),
    ]
    return [
        (pii_type, *match.span())
        for pii_type, pattern, is_valid in detectors
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def bm25_top_k(rows, items, count=10, k1_tenths=8, b_percent=75):
    docs = [(doc_id, Counter(tokenize_alphanumeric(text))) for doc_id, text in rows]
    docs = [
        (doc_id, term_freqs, term_freqs.total())
        for doc_id, term_freqs in docs
        if term_freqs
    ]
    doc_freqs = Counter(term for _, term_freqs, _ in docs for term in term_freqs)
    num_docs = len(docs)
    total_terms = sum(length for *_, length in docs)

    def score(query_terms, term_freqs, length):
        length_norm = k1_tenths * (
            100 - b_percent + b_percent * length * num_docs // total_terms
        )
        return sum(
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + length_norm))
            for term in query_terms
            if term in term_freqs
        )

    for item_id, text in set(items):
        query_terms = tokenize_alphanumeric(text)
        ranked = sorted(
            (-score(query_terms, *doc_stats), doc_id is None, doc_id)
            for doc_id, *doc_stats in docs
        )
        for rank, (neg_score, _, doc_id) in enumerate(ranked[:count], 1):
            if neg_score:
                yield item_id, rank, doc_id, -neg_score


def sha256(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*fields):
    return sha256(
        *("-" if x is None else f"{len(str(x).encode())}:{x}" for x in fields)
    )


def build_merkle_tree(nodes, arity):
    """Return the root digest and, for each leaf, its left and right siblings at every level."""
    positions, proofs = range(len(nodes)), [[] for _ in nodes]
    while len(nodes) > 1:
        for pos, proof in zip(positions, proofs):
            start = pos - pos % arity
            proof.append(
                ("".join(nodes[start:pos]), "".join(nodes[pos + 1 : start + arity]))
            )
        nodes = [
            sha256(*nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ]
        positions = [pos // arity for pos in positions]
    return nodes[0], proofs


def build_inclusion_proofs(rows, arity=2):
    """Yield (id, leaf, subroot, root, proof) for each (id, source, language, length, text) row."""
    partitions = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf(*row))
    ):
        partitions[row[2] is not None, (row[2] or "").encode()].append(
            (row[0], leaf(*row))
        )
    partitions = [partitions[key] for key in sorted(partitions)]
    subtrees = [
        build_merkle_tree([digest for _, digest in leaves], arity)
        for leaves in partitions
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    for leaves, (subroot, proofs), subroot_proof in zip(
        partitions, subtrees, subroot_proofs
    ):
        for (doc_id, digest), proof in zip(leaves, proofs):
            yield doc_id, digest, subroot, root, proof + subroot_proof


def folded_root(digest, proof):
    for left, right in proof:
        digest = sha256(left, digest, right)
    return digest


def presence_kernel(text, other_text, max_n=4):
    def byte_ngrams(text):
        data = b" " + re.sub(rb"[^a-z\x80-\xff]", b" ", text.lower().encode()) + b" "
        return {
            data[i : i + n]
            for n in range(1, max_n + 1)
            for i in range(len(data) - n + 1)
        }

    ngrams = byte_ngrams(text)
    other_ngrams = byte_ngrams(other_text)
    return len(ngrams & other_ngrams) / math.sqrt(len(ngrams) * len(other_ngrams))


def rule_verdicts(rows, max_line_fraction):
    """Yield (id, text without boilerplate, whether it is kept) for each (id, text, host) row."""

    def normalize_line(line):
        return re.sub("[0-9]+", "0", " ".join(tokenize_whitespace(line.lower())))

    pages_by_host = defaultdict(set)
    pages_by_line = defaultdict(set)
    for _, text, host in rows:
        for line in filter(None, map(normalize_line, text.split("\n"))):
            pages_by_host[host].add(text)
            pages_by_line[host, line].add(text)
    for doc_id, text, host in rows:
        max_pages = max(4, max_line_fraction * len(pages_by_host[host]))
        cleaned = "\n".join(
            x
            for x in text.split("\n")
            if len(pages_by_line[host, normalize_line(x)]) <= max_pages
        )
        words_before = len(tokenize_whitespace(text))
        words_after = len(tokenize_whitespace(cleaned))
        is_too_short = words_after < min(words_before, max(20, words_before / 4))
        yield doc_id, cleaned, not (is_too_short or compute_text_metrics(text)[-1])
