"""Unoptimized reference implementations of the corpus operators."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

from celltally.llm import quality_rules
from celltally.llm.arrays import mix64


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items, size):
    return [tuple(items[i : i + size]) for i in range(len(items) - size + 1)]


def find_repeated_positions(texts, size):
    """Return each text's word positions covered by a window that occurs more than once in the corpus."""
    windows = [sliding_windows(words_of(text), size) for text in texts]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    starts = [
        [i for i, window in enumerate(doc_windows) if counts[window] > 1]
        for doc_windows in windows
    ]
    return [
        {start + offset for start in doc_starts for offset in range(size)}
        for doc_starts in starts
    ]


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_item in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_item in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_item != target_item),
                )
            )
    return row[-1]


def remove_repeated_lines(texts, max_edits, min_length):
    seen, results = set(), []

    def is_near_duplicate(line, other):
        comparable = (
            min(len(line), len(other)) >= min_length
            and abs(len(line) - len(other)) <= max_edits
        )
        return comparable and edit_distance(line, other) <= max_edits

    for text in texts:
        kept_lines = []
        for line in (text or "").split("\n"):
            if (
                not words_of(line)
                or line not in seen
                and not any(is_near_duplicate(line, other) for other in seen)
            ):
                kept_lines.append(line)
            if words_of(line):
                seen.add(line)
        results.append("\n".join(kept_lines))
    return results


def compute_classes_and_link_counts(texts, threshold=0.8):
    word_lists = [words_of((text or "").lower()) for text in texts]
    shingle_sets = [
        (
            set(map(" ".join, sliding_windows(words, min(5, len(words)))))
            if words
            else set()
        )
        for words in word_lists
    ]
    adjacency = [[] for _ in shingle_sets]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(left & right)) and overlap / (
            len(left) + len(right) - overlap
        ) >= threshold:
            adjacency[i].append(j)
            adjacency[j].append(i)
    class_ids = list(range(len(texts)))
    while class_ids != (
        updated_ids := [
            min(class_ids[j] for j in [i, *neighbors])
            for i, neighbors in enumerate(adjacency)
        ]
    ):
        class_ids = updated_ids
    return list(zip(class_ids, map(len, adjacency)))


def alignment_score(item, text):
    item, words = (
        re.findall(r"[^\W_]+", value.lower()) for value in (item, text or "")
    )
    best_score, row = 0, [0] * (len(words) + 1)
    for item_word in item:
        prev_row, row = row, [0]
        for j, word in enumerate(words):
            row.append(
                max(
                    0,
                    row[-1] - 1,
                    prev_row[j + 1] - 1,
                    prev_row[j] + (2 if word == item_word else -1),
                )
            )
        best_score = max(best_score, *row)
    return best_score


def max_dice_coefficient(text, template):
    """Return the highest bigram Dice coefficient between the template and any contiguous span of words in the text."""
    text_bigrams, template_bigrams = (
        sliding_windows(re.findall(r"[^\W_]+", value.lower()), 2)
        for value in (text, template)
    )
    best_score = 0
    template_bigrams = set(template_bigrams)
    for start in range(len(text_bigrams)):
        seen, overlap = set(), 0
        for bigram in text_bigrams[start:]:
            overlap += bigram in template_bigrams and bigram not in seen
            seen.add(bigram)
            best_score = max(
                best_score, 2 * overlap / (len(seen) + len(template_bigrams))
            )
    return best_score


class KneserNey:
    def __init__(self, texts, order):
        self.order = order
        self.following = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts if text for ngram in self._grams(text))
        for length in range(order, 0, -1):
            n = Counter(counts.values())
            y = n[1] / max(n[1] + 2 * n[2], 1)
            estimates = [
                k - (k + 1) * y * n[k + 1] / n[k] if n[k] and n[k + 1] else 0
                for k in (1, 2, 3)
            ]
            self.discounts[length] = [
                0,
                *(estimates if min(estimates) > 0 else (0.5, 1, 1.5)),
            ]
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def _grams(self, text):
        return sliding_windows(
            [255] * (self.order - 1) + list(text.encode()) + [254], self.order
        )

    def probability(self, ngram):
        if not ngram:
            return 1 / 256
        lower_order_prob = self.probability(ngram[1:])
        next_counts = self.following.get(ngram[:-1])
        discounts = self.discounts[len(ngram)]
        if not next_counts:
            return lower_order_prob
        count, discount_mass = next_counts.get(ngram[-1], 0), sum(
            discounts[min(count, 3)] for count in next_counts.values()
        )
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / sum(next_counts.values())

    def perplexity(self, text):
        ngrams = self._grams(text)
        return math.exp(
            -sum(math.log(self.probability(ngram)) for ngram in ngrams) / len(ngrams)
        )


def find_shingle_components(texts, percent=85):
    """Return each text's shingle count and the lowest text index in its connected component."""
    word_lists = [
        words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        for text in texts
    ]
    shingle_sets = [
        (
            set(map(" ".join, sliding_windows(words, min(5, len(words)))))
            if words
            else set()
        )
        for words in word_lists
    ]
    roots = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if roots[i] != roots[j] and (overlap := len(left & right)):
            if 100 * overlap >= percent * (len(left) + len(right) - overlap):
                low, high = sorted((roots[i], roots[j]))
                roots = [low if root == high else root for root in roots]
    return list(zip(map(len, shingle_sets), roots))


def apply_fill_in_middle(
    doc_id, text, unit_pattern=r"[^\n]*\n|[^\n]+", seed=7, percent=100
):
    """Return a text's unit count, FIM format, prefix length, middle length and transformed text."""
    text = text or ""
    digest = hashlib.sha256(
        f"{seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    units = re.findall(unit_pattern, text)
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= percent:
        return len(units), "plain", None, None, text
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    if draws[3] % 100 < 50:
        return (
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


def align_token_lists(text, tokens_a, tokens_b):
    """Align two lists of (id, bytes) tokens by byte offset and return the aligned groups and linked ID pairs."""
    if not text or any(
        b"".join(piece for _, piece in tokens) != f" {text}".encode()
        for tokens in (tokens_a, tokens_b)
    ):
        return [], []
    byte_to_token_maps = (
        [i for i, (_, piece) in enumerate(tokens) for _ in piece]
        for tokens in (tokens_a, tokens_b)
    )
    links = sorted(set(zip(*byte_to_token_maps)))
    groups = []
    for a, b in links:
        if not groups or (a not in groups[-1][0] and b not in groups[-1][1]):
            groups.append(({}, {}))
        groups[-1][0][a], groups[-1][1][b] = str(tokens_a[a][0]), str(tokens_b[b][0])
    formatted_groups = [
        "|".join(",".join(side.values()) for side in group) for group in groups
    ]
    return formatted_groups, [(tokens_a[a][0], tokens_b[b][0]) for a, b in links]


def language_profile(text, dimensions):
    def encode_letter(letter, position):
        hashes = mix64(
            np.array([ord(letter) << 32 | lane for lane in range(dimensions // 64)])
        )
        return np.roll(
            1 - 2 * np.unpackbits(hashes.view(np.uint8)).astype(int), 64 * position
        )

    letters = [letter.lower() if letter.isalpha() else " " for letter in f" {text} "]
    counts = Counter(
        trigram for trigram in sliding_windows(letters, 3) if trigram[1] != " "
    )
    return sum(
        count.bit_length() * math.prod(map(encode_letter, trigram, range(3)))
        for trigram, count in counts.items()
    )


def is_good_line(line):
    num_separators, num_symbols = (
        sum(map(line.count, substrings))
        for substrings in (quality_rules.MENU_SEPARATORS, "#*$%&|<>!?")
    )
    is_menu = num_separators and len(line) <= 30 * (num_separators + 1)
    has_back_marker = line.lstrip().startswith((*"«‹←",)) and not set("»›") & set(line)
    has_forward_marker = line.rstrip().endswith((*"»›→…", "...")) and not set(
        "«‹"
    ) & set(line)
    is_link = len(line) <= 30 and (has_back_marker or has_forward_marker)
    is_copyright_notice = len(line) <= 200 and re.search(
        quality_rules.COPYRIGHT_PATTERN, line
    )
    is_sentence = re.search(
        quality_rules.SENTENCE_END_PATTERN, line, re.ASCII
    ) and 100 * (num_symbols - 1) <= 15 * len(line)
    return not words_of(line) or bool(
        is_sentence and not (is_menu or is_link or is_copyright_notice)
    )


def classify_lines(texts):
    """Return a list of (line, is_kept) pairs for each text."""
    pages = [text.split("\n") for text in texts]
    bodies_by_template = defaultdict(set)
    edge_templates = []
    for lines in pages:
        nonblank_indices = [i for i, line in enumerate(lines) if words_of(line)]
        edge_indices = nonblank_indices[:3] + nonblank_indices[-3:]
        edge_templates.append(
            {
                i: re.sub("[0-9]+", "0", lines[i])
                for i in edge_indices
                if len(lines[i]) <= 200
            }
        )
        for template in edge_templates[-1].values():
            bodies_by_template[template].add(
                max((len(lines[i]), lines[i]) for i in nonblank_indices)
            )
    return [
        [
            (
                line,
                is_good_line(line) and len(bodies_by_template[templates.get(i)]) < 10,
            )
            for i, line in enumerate(lines)
        ]
        for lines, templates in zip(pages, edge_templates)
    ]
