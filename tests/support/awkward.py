"""Synthetic source tables covering a wide range of edge cases. None of it is real data."""

import random
from datetime import date, datetime, timedelta

INT_MAX = 2**31 - 1
INT_MIN = -(2**31)
NAN = float("nan")
INF = float("inf")


def make_edge_case_rows():
    rng = random.Random(11)
    return {
        "census": census(rng),
        "houses": houses(rng),
        "patients": patients(rng),
        "xy_pairs": xy_pairs(rng),
        "array_pairs": ARRAY_PAIRS,
        "point_samples": point_samples(rng),
        "feature_rows": feature_rows(rng),
        "embeddings": embeddings(rng),
        "value_rows": [(i, *line) for i, line in enumerate(VALUE_LINES)],
        "texts": list(enumerate(PASSAGES, -2)),
        "text_inserts": TEXT_INSERTS,
        "tagged_words": tagged_words(rng),
        "pos_lexicon": LEXICON,
    }


def inject_nulls(rng, rows, keep=0):
    """Replace about 5% of values with null, except in the first `keep` columns."""
    return [
        tuple(None if i >= keep and rng.random() < 0.05 else v for i, v in enumerate(r))
        for r in rows
    ]


def make_invalid_vectors(vector):
    return [
        None,
        [],
        vector[:-1],
        [*vector, 1.0],
        *([invalid, *vector[1:]] for invalid in (None, NAN, INF, -INF)),
    ]


def census(rng):
    def make_response(district):
        hours = rng.choice([0, 20, 40, 40, 55])
        bachelor = rng.randint(0, 1)
        married = rng.randint(0, 1)
        earns = 700 * hours + 15_000 * bachelor + rng.randint(-20_000, 20_000)
        surveyed_at = datetime(2024, 9, 30, 23, 30) + timedelta(
            days=rng.randint(0, 8) * 10
        )
        load_date = surveyed_at.date() + timedelta(days=rng.choice([0, 7, 8, 40]))
        return (
            rng.randint(1, 150),
            district,
            earns,
            hours,
            bachelor,
            married,
            surveyed_at,
            load_date,
        )

    old_load = (datetime(2024, 3, 31, 2, 30), date(2024, 11, 30))
    new_load = (datetime(2024, 1, 1), date(2024, 12, 1))
    return [
        *inject_nulls(
            rng,
            [
                make_response(rng.choice([7, 7, 7, None, *range(10, 16)]))
                for _ in range(240)
            ],
        ),
        *[make_response(100 + i // 3) for i in range(45)],
        *[(5, 7, 31_000, 40, 0, 1, *old_load)] * 120,
        (1, -1, 9_000_000, 168, 9, 9, *new_load),
        *[(2, 0, earns, 0, 0, 0, *old_load) for earns in (0, 100, 350)],
        *[(3, 1, 500, hours, hours % 2, hours % 2, *new_load) for hours in range(6)],
        *[
            (4, 2, earns, 40, int(earns > 50), 1, *old_load)
            for earns in (10, 50, 51, 90_000)
        ],
        *[
            (4, 3, earns, 40, label, 1, *old_load)
            for earns, label in [(-9, 0), (51, 0), (50, 1), (900_000, 1)]
        ],
        *[
            (4, 4, earns, 40, label, 1, *new_load)
            for earns, label in [(10, 0), (50, 0), (50, 1), (70, 1)]
        ],
        (6, 2**62, None, 40, 1, 1, *new_load),
        (None,) * 8,
    ]


def houses(rng):
    def make_sale():
        tax = rng.randint(0, 5_000)
        bath = rng.randint(2, 7) / 2
        size = rng.randint(400, 4_000)
        price = int(25 * tax + 9_000 * bath + 60 * size + rng.gauss(0, 20_000))
        return (
            rng.randint(1, 120),
            tax,
            rng.choice([2, 3, 3, 3, None]),
            bath,
            price,
            size,
            rng.randint(0, 9),
        )

    return [
        *inject_nulls(rng, [make_sale() for _ in range(220)]),
        *[(9, 1_000, 3, 2.0, 150_000, 1_500, INT_MAX)] * 60,
        *[(None, 800, 3, bath, 90_000, 900, 1) for bath in (NAN, INF, -INF)],
        (200, 3_000, 10, 2.0, 240_000, 2_500, 1),
        *[(201, 700, 11, 1.5, price, 1_200, 1) for price in (80_000, 95_000)],
        *[(202, 700, 12, 1.5, 80_000, 1_200, 1)] * 3,
        *[
            (203, 100 * i * i, 13, 0.1, 50_000 + 7_001 * (i % 3), 900 + 31 * i, 1)
            for i in range(7)
        ],
        *[
            (204, 90 * i * i, 14, i % 3, 5 + 180 * i * i + 3 * 77 * i, 77 * i, 1)
            for i in range(8)
        ],
        *[
            (205, 0, 15, 1.0 + i % 2, 60_000 + 999 * i * i, 1_000 + 50 * i, 1)
            for i in range(6)
        ],
        *[
            (206, tax, 16, 1.0, None, size, 1)
            for tax, size in [(INT_MAX, None), (INT_MAX, 5), (INT_MIN, 10**7)]
        ],
        (None,) * 7,
    ]


def patients(rng):
    def make_patient():
        treatment = rng.randint(0, 1)
        anxiety = rng.randint(4, 16) * 5
        attack = int(rng.gauss(anxiety - 8 * treatment, 18) > 50)
        return (
            rng.choice([0, rng.randint(-50, 400), rng.randint(1, 2**60)]),
            attack,
            treatment,
            anxiety,
        )

    return [
        *inject_nulls(rng, [make_patient() for _ in range(300)], keep=1),
        *[(0, 0, 1, 45)] * 40,
        (1, 9, 0, 70),
        (2, 1, 5, 75),
        (3, None, None, None),
    ]


def xy_pairs(rng):
    pairs = [
        (x, 3 * x + rng.randint(-40, 40))
        for x in (rng.randint(-20, 100) for _ in range(140))
    ]
    return [
        *inject_nulls(rng, pairs),
        *[(0, 0)] * 70,
        (None, None),
        (INT_MAX, None),
        (None, INT_MIN),
    ]


def point_samples(rng):
    def make_point():
        cluster = rng.choice([0, 0, 0, 1, 2])
        return [
            0.1,
            *(round(rng.gauss(3 * cluster, 1), 2) * 10.0 ** (i % 4) for i in range(12)),
        ]

    vectors = [
        *(make_point() for _ in range(120)),
        *[make_point()] * 60,
        *make_invalid_vectors(make_point()),
    ]
    return [(rng.choice([None, 1, i]), vector) for i, vector in enumerate(vectors)]


def feature_rows(rng):
    def make_example():
        x = [round(rng.gauss(0, 1 + i % 3), 2) for i in range(24)]
        x[1], x[5] = x[0] + round(rng.gauss(0, 0.05), 3), 1e6 + x[5]
        signal = 2 * x[0] - x[3] + (x[5] - 1e6) / 2
        return (
            rng.choice([None, 1, rng.randint(0, 99)]),
            signal + rng.gauss(5, 1),
            int(rng.gauss(signal, 3) > 0),
            x,
        )

    base_row = make_example()
    return [
        *(make_example() for _ in range(400)),
        *[base_row] * 50,
        *[(2, 1.0, 1, x) for x in make_invalid_vectors(base_row[3])],
        *[
            (3, y, outcome, base_row[3])
            for y, outcome in [(None, None), (NAN, 9), (INF, -1)]
        ],
    ]


def embeddings(rng):
    def make_vector(cluster):
        return [rng.gauss(float(i % 12 == cluster), 0.3) for i in range(64)]

    vectors = [
        *(make_vector(i % 12) for i in range(90)),
        *[make_vector(0)] * 30,
        [0.0] * 64,
        *make_invalid_vectors(make_vector(1)),
    ]
    return [
        (i, vector, rng.choice([None, 0, 0, 1])) for i, vector in enumerate(vectors)
    ]


def tagged_words(rng):
    def make_sentence():
        noun, verb = rng.choices(["fish", "saw", "duck", "Ünï"], k=2)
        return [
            ("The", "DT"),
            (noun, "NN"),
            ("can", "MD"),
            (verb, "VB"),
            (".", rng.choice([".", ".", None])),
        ]

    rows = [
        (i, position, *token)
        for i in range(150)
        for position, token in enumerate(make_sentence(), 1)
    ]
    return [
        *rows,
        *rows[:40],
        (900, INT_MAX, "", "NN"),
        (900, -5, "fish", None),
        (901, 4_096, "7", "CD"),
    ]


ARRAY_PAIRS = [
    (1, [3, 1, 4, 1, 5], [9, 2, 6, 5, 3]),
    (1, [3, 1, 4, 1, 5], [9, 2, 6, 5, 3]),
    (None, None, [1]),
    (2, [1, 2], None),
    (3, [], []),
    (4, [], [1, 2]),
    (5, [7], [8]),
    (6, [None, None], [1, None]),
    (7, [1, None, 3, 4], [2, 5, None, 9]),
    (8, [INT_MAX, INT_MIN, INT_MAX], [INT_MAX, INT_MAX, INT_MIN]),
    (9, [INT_MAX, INT_MAX - 1, INT_MAX - 3], [INT_MAX - 1, INT_MAX - 2, INT_MAX - 4]),
    (10, [INT_MAX] * 3, [1, 2, 3]),
    (11, list(range(5_000)), [i * i % 97 for i in range(5_000)]),
    (12, [1, 2, 3], [1, 2]),
    (None, None, None),
]

# A mix of valid and intentionally malformed lines.
VALUE_LINES = [
    *(
        ("houses", text)
        for text in [
            "(1,2,3,4,5,6,7)",
            "  (  +01 , -002 , nUlL , -0.50 , NULL , 2147483647 , -2147483648 )  ",
            "(null, 900, 2, 1.5, NULL, 1000, 0)",
            "(9223372036854775807,0,0,0,0,0,0)",
            "(9223372036854775808,0,0,0,0,0,0)",
            "(1,2147483648,3,4,5,6,7)",
            f"(1,{'0' * 60}2,3,4,5,6,7)",
            f"(1,2,3,{'9' * 400},5,6,7)",
            *(
                f"(1,2,3,{bath},5,6,7)"
                for bath in [
                    "4.",
                    ".5",
                    "1e3",
                    "NaN",
                    "'4'",
                    "",
                    "4 4",
                    "- 4",
                    "\t4",
                    "٤",
                ]
            ),
            *(
                "(1,2.0,3,4,5,6,7)",
                "(1,2,3,4,5,6)",
                "(1,2,3,4,5,6,7,8)",
                "((1,2,3,4,5,6,7))",
                "[1,2,3,4,5,6,7]",
            ),
            *(
                "(1,2,3,4,5,6,7);",
                "(1,2,3,4,5,6,7)\n",
                "(1,2,3,4,5,6,7)" * 3_000,
                "(1,2",
                "",
                "  ",
                None,
            ),
        ]
    ),
    *(
        ("patients", text)
        for text in [
            *(
                "(1, 9, NULL, 57)",
                "(1, 9, NULL, 57)",
                "(Null, 1, 1, 50)",
                "(NULL, 1, 1, 99999999999)",
            ),
            *(
                "(NULL, 1, 1)",
                "(1, 0, 1, 5.0)",
                "(-0, +1, 00, -7)",
                "(1, NULLL, 0, 0)",
                None,
            ),
        ]
    ),
    *(
        ("array_pairs", text)
        for text in [
            *(
                "(44, '{3,-1}', '{0, 7}')",
                " ( NULL , ' { } ' , null ) ",
                "(1,'{ NULL , +07 }','{}')",
            ),
            *(
                f"(1, {array}, NULL)"
                for array in [
                    "'{2147483648}'",
                    "'{1,,2}'",
                    "'{1,}'",
                    "'{{1}}'",
                    "'{1.5}'",
                ]
            ),
            *(
                f"(1, {array}, NULL)"
                for array in ["{1}", "'NULL'", "'{1 2}'", "'{1}''{2}'", "7"]
            ),
            f"(2, '{{{', '.join(map(str, range(20_000)))}}}', '{{-2147483648}}')",
            *("(99999999999999999999, '{1}', '{1}')", "(1, '{1}')", None),
        ]
    ),
    ("Houses", "(1,2,3,4,5,6,7)"),
]

PASSAGES = [
    "At nine o'clock the Cat didn't see 42 dogs, 3.5 or 4x4.",
    "At nine o'clock the Cat didn't see 42 dogs, 3.5 or 4x4.",
    "DIDN'T n't 1n't shouldn't've can’t isn'tn't dogs' 'tis rock'n'roll o'9",
    "tab\there\nno\u00a0break zero\u200bwidth cafe\u0301 ÉCOLE 猫が好き ٤٢ \U0001f600\U0001fae0 \U0001d49cn't",
    "a'b" * 5_000 + " the" * 3_000,
    " \t\n",
    "",
    None,
]

TEXT_INSERTS = [
    (9, 100, "late"),
    (3, 100, "first"),
    (3, 100, "first"),
    (4, None, "no id"),
    (4, None, "no id"),
    (5, 0, "taken"),
    (6, 101, None),
    (7, 101, "second"),
    (8, 102, ""),
    (-1, 5, None),
    *[(1_000 - i, 103, f"attempt {i}") for i in range(30)],
]

LEXICON = [
    *[
        ("the", "DT", INT_MAX),
        ("The", "DT", INT_MAX),
        ("the", "NN", INT_MAX),
        ("the ", "XX", 5),
    ],
    *[("cat", "VB", 2), ("CAT", "JJ", 1), ("cat", "JJ", 1), ("cat", None, 99)],
    *[
        ("see", "VB", None),
        ("see", "AA", -1),
        ("école", "FW", 0),
        ("42", "LS", 1),
        ("n't", "RB", 3),
    ],
    (None, "ZZ", 1),
]
