"""Generate a small edge-case dataset. All text is synthetic, and much is deliberately malformed.

A third of each table is one repeated value, ids include negatives and values above 2^53, and
timestamps fall on day, week and month boundaries.
"""

import json
import random
from datetime import datetime, timedelta, timezone

from tests.support import write_table

WORDS = (
    "market markets Markets rally rallied bank banks glass chips relational hopping happy ponies "
    "well-made isn't they'll actor's ACTOR'S U.S. 10/10 1,000 a,b 2014 ٢٠٢٤ café café Straße "
    "ФИЛЬМ 市场 𝔸𝔹𝔸 😀 snake_case 'quoted' wait... yes--no (aside) <br /> the The and said one "
    "x²y zero\u200bwidth s ss ''s n't ---'s ....'s"
).split(" ") + ["search engine", "Search Engines", "very very", "bye bye"]
SEPARATORS = [" "] * 12 + [
    "\t",
    "\r\n",
    "\xa0",
    "\N{THIN SPACE}",
    "  ",
    ", ",
    ". ",
    "\x1c",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \xa0\n",
    "NA",
    "nan",
    "12345",
    "?!",
    "again " * 300,
    "long" * 3000,
]
EDGE_CASE_SERIES = [
    *(
        None,
        "",
        "[]",
        " [ ] ",
        "[1,",
        "[[1],[2]]",
        "[1,null]",
        "[NaN]",
        "[1e999]",
        '["7.5"]',
        "3",
    ),
    *(
        "[1] x",
        "[01]",
        "[1.]",
        "[+1]",
        "[1,]",
        "[true]",
        "[5]",
        "[-0, 0.0]",
        "[2,2,2]",
        "[2,2]",
    ),
    *("\t[1E+1 ,\n-2e-1]\r\n", "[1e-999, 123456]"),
]
CSV_FILES = [
    ("news", None),
    ("news", ""),
    ("news", "Id,Title"),
    (
        "news",
        '\ufeff"Id",Title,Content,Target\r\n1,"a,""b""\r\nc",d\\,0\r\n\r\n2,,"",\r\n',
    ),
    (
        "news",
        "\n\n,Target,Id\n0,4,3\n0, 1,4\n0,1, -5 \n0,1,1.0\n0,1,\n0,1\n0,1,6,7\n0,x,y\n \n",
    ),
    ("news", 'Title\nNA\n""\n" "\n""""'),
    (
        "reviews",
        "review,id\nfine,9223372036854775807\nbig,9223372036854775808\ntab,\t1\nwide,４",
    ),
    ("reviews", 'sentiment,review,ID\n1,"one\n\ntwo",x\n2,three,y\n01,four,z\n'),
    ("series", 'id,x,y\n1,"[1, 2]",[]\n2,[1],\nx,[1],[1]\n3,[NaN],[1]\n4,[1]\n'),
    ("series", "id,x\n1,[1]\n"),
    ("series", "key,x,y\n1,[1],[2]\n"),
]
BOUNDARY_TIMESTAMP = datetime(2024, 12, 1, tzinfo=timezone.utc)


def write_edge_case_dataset(data_dir):
    rng = random.Random(5)

    def random_words(max_words):
        words = rng.choices(
            WORDS, range(len(WORDS) + 5, 5, -1), k=rng.randint(1, max_words)
        )
        return "".join(word + rng.choice(SEPARATORS) for word in words)

    def random_text(max_words, repeated_text):
        draw = rng.random()
        return (
            repeated_text
            if draw < 0.33
            else rng.choice(EDGE_CASE_TEXTS) if draw < 0.42 else random_words(max_words)
        )

    def random_ids(count):
        return rng.sample([*range(-count, count), *range(2**53, 2**53 + count)], count)

    def random_timestamp():
        offset = timedelta(
            days=rng.choice([-62, -30, -6, 0, 1, 31]), seconds=rng.choice([-1, 0])
        )
        return None if rng.random() < 0.1 else BOUNDARY_TIMESTAMP + offset

    def random_foreign_key():
        return rng.choice([7, 7, None, 1, 2, rng.randrange(50)])

    def random_article(*label):
        content = random_text(40, "bank markets rally")
        title = None if content == "bank markets rally" else random_text(3, "Update")
        return title, content, *label, random_foreign_key(), random_timestamp()

    def random_target():
        return rng.choice([0, 0, 0, 1, 1, 2, 2, 3, 3, None, 9])

    def random_review(*label):
        return (
            random_text(60, "happy happy well-made market"),
            *label,
            random_foreign_key(),
            random_timestamp(),
        )

    def random_series():
        level = rng.choice([0, 0, 1, 3, -40])
        draw = rng.random()
        values = [
            level + rng.randint(-4, 4) / 4 for _ in range(rng.choice([1, 3, 8, 12, 30]))
        ]
        if draw < 0.5:
            return "[0, 0.5, 1, 0.5]" if draw < 0.33 else rng.choice(EDGE_CASE_SERIES)
        return json.dumps(values)

    def random_event():
        event_type = rng.choice(["view", "click", "View", None])
        value = rng.choice([None, float("nan"), float("-inf"), *map(float, range(9))])
        return (
            rng.randrange(40),
            random_timestamp(),
            random_foreign_key(),
            event_type,
            value,
        )

    article_ids = random_ids(600)
    edits = [
        (
            i,
            rng.choice([article_ids[0], rng.choice(article_ids), 10**6 + i % 9]),
            random_timestamp(),
        )
        + (rng.choice([True, False, False, None]), *random_article(random_target()))
        for i in random_ids(150)
    ]
    tables = {
        "news_train": [(i, *random_article(random_target())) for i in article_ids],
        "news_test": [(i, *random_article()) for i in random_ids(60)],
        "news_edits": edits + rng.choices(edits, k=30),
        "reviews_train": [
            (i, *random_review(rng.choice([0, 1] * 6 + [None, -1])))
            for i in random_ids(1100)
        ],
        "reviews_test": [(i, *random_review()) for i in random_ids(60)],
        "series_pairs": [(i, random_series(), random_series()) for i in random_ids(150)]
        + [(10**6 + i, series, "[]") for i, series in enumerate(EDGE_CASE_SERIES)],
        "series_templates": [
            (i, rng.choice([0, 1, 2, None]), random_series()) for i in random_ids(20)
        ],
        "csv_files": [(i, *file) for i, file in enumerate(CSV_FILES * 2)],
        "stop_words": [("THE",), ("and",), ("and",), ("isn't",), ("very",), ("they",)],
        "events": [random_event() for _ in range(500)],
    }
    for name, rows in tables.items():
        write_table(data_dir / f"{name}.parquet", name, rows)
