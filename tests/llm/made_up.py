"""Synthetic test data: prose in artificial languages, random edits and edge-case texts."""

import os
import random

import pytest

requires_vocabularies = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="set TOKENIZER_DIR to their folder"
)

SYLLABLES = {
    "aa": "th an er on re ing st ou ble wh".split(),
    "bb": "sch ein ung ü ch keit ge tz ä pf".split(),
    "cc": "ка ро ни ст во ще лю ды".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\n ",
    "x",
    "12 34 ... 56",
    "It's   two  spaces,  \n\n  isn't it?  I'LL  go.\x0b\x0c\x1c\x85 end 　 ",
    "İstanbul ΟΔΟΣ é ́a ẞ ǅ 漢字かな。한국어 🙂🙂 \x00 a^b ^ <|endoftext|> <|ENDOFTEXT|> x.y,z",
]


class TextGenerator(random.Random):
    def words(self, num_words, lang="aa"):
        return [
            "".join(self.choices(SYLLABLES[lang], k=self.randint(1, 4)))
            for _ in range(num_words)
        ]

    def line(self, num_words, lang="aa"):
        return " ".join(self.words(num_words, lang)).capitalize() + "."

    def prose(self, num_lines, lang="aa"):
        return "\n".join(self.line(self.randint(8, 25), lang) for _ in range(num_lines))

    def edited(self, items, num_edits, alphabet):
        """Return `items` after `num_edits` random insertions, deletions or substitutions, drawing from `alphabet`."""
        items = list(items)
        for _ in range(num_edits):
            pos, (num_deleted, num_inserted) = self.randrange(
                len(items) + 1
            ), self.choice([(0, 1), (1, 0), (1, 1)])
            items[pos : pos + num_deleted] = self.choices(alphabet, k=num_inserted)
        return items


def documents(spark, texts, langs=None):
    """Create a documents DataFrame with sequential IDs starting at 0, coalesced to three partitions."""
    rows = zip(range(len(texts)), texts, langs or ["aa"] * len(texts))
    return spark.createDataFrame(
        list(rows), "doc_id long, text string, lang string"
    ).coalesce(3)


def collect_by_doc_id(df, *columns):
    """Collect values ordered by `doc_id`: scalars for a single column, tuples for multiple columns."""
    rows = [
        row[1:]
        for row in sorted(
            df.select("doc_id", *columns).collect(), key=lambda row: row[0]
        )
    ]
    return rows if len(columns) > 1 else [value for (value,) in rows]
