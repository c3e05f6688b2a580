"""A small edge-case dataset covering common data quality problems.

All data here, including the corrupted ids, dates and log lines, is synthetic test data.
"""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldspar.sources.run_log import FIELDS
from foldspar.sources.tables import BREAKDOWN_CLASSES, LEARNERS, SCHEMAS

WORK_TYPES = ("bodywork", "cleaning", "inspection", "mechanical", "relocation", "tyres")

MODELS = [
    "Korvane",
    "KORVANE",
    "Avenko Lira",
    "Avenko Lira ",
    "",
    "Unknown",
    'it\'s "quoted", \\ ${x}\nand broken',
    "Зорвик",
    "～",
    "\U0001f697",
    None,
]
CLASSES = [*BREAKDOWN_CLASSES[:5], "Battery", "wiper.blade`s"]
EDGE_CASE_LEARNERS = ["CB", "", "a b/c%2F~7E*+", "x_submit_proba", "лес", "cb_1"]
DATES = [
    "2023-2-30",
    "2023/02/3 9:5",
    " 2024 2 31 24:0:59",
    "0002023.007.0T00:000",
    "23-1-1",
    "0-1-1",
    "12345-1-1 100:1",
    "2023-13-1",
    "2023-4-32",
    "2023-99999999999999999999-1",
    "٢٠٢٣-١-١",
    "2022-12\n-1",
    "2023-4",
    "unknown",
    "",
    None,
]
TRAIN_IDS = [f"A{n:02d}KC" for n in range(60)] + ["a00kc", "", " spaced ", 'q"uo,te\nd']
TEST_IDS = [f"B{n:02d}KA" for n in range(25)] + ["A01KC", "В00КА"]
USER_IDS = [f"u{n}" for n in range(12)] + ["U0", ""]


def write_table(
    folder: Path, name: str, rows: list[tuple], part: str | None = None
) -> None:
    """Write `rows` as a single-file table, or as the part file `part` in the table's directory."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    path = folder / f"{name}.parquet" / (f"{part}.parquet" if part else "")
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


class _TableGenerator:
    """Row generator with one method per table. A third of the fact rows share one hot key."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *options):
        return self.random.choice(options)

    def skewed(self, options):
        return options[0] if self.random.random() < 1 / 3 else self.pick(*options)

    def number(self, low, high, digits=None):
        if self.random.random() < 0.15:
            return None
        return round(self.random.uniform(low, high), digits)

    def with_repeats(self, rows):
        return rows + self.random.sample(rows, len(rows) // 10)

    def car(self, car_id):
        categories = self.pick("city", "business", None), self.pick(
            "petrol", "diesel", "", None
        )
        numeric_values = (
            self.number(2012, 2019),
            self.number(0, 127),
            self.pick(2020, None),
        )
        return (
            car_id,
            self.skewed(MODELS),
            *categories,
            self.number(2, 5, 1),
            *numeric_values,
        )

    def car_train(self):
        days = [round(self.random.uniform(-2, 90), 1) for _ in TRAIN_IDS]
        return [
            (*self.car(i), d, self.skewed(CLASSES)) for i, d in zip(TRAIN_IDS, days)
        ]

    def car_test(self):
        return [self.car(i) for i in TEST_IDS] + [
            ("NEW", "unseen", "van", "gas", *[None] * 4)
        ]

    def rides_info(self):
        car_ids = [*TRAIN_IDS[:40], *TEST_IDS[15:], "stray", None]
        user_ids = [*USER_IDS, "ghost", None]
        rows = [
            (
                f"T{n % 50}",
                self.skewed(user_ids),
                self.skewed(car_ids),
                self.pick(*DATES),
                *(self.number(0, 10, 1), self.number(1, 1e6, 3), None),
                *(
                    self.pick(0.0, 30.0, 45.5, None),
                    self.number(40, 160, 1),
                    self.number(0, 4),
                ),
                *(
                    self.pick(0.0, -0.0, 0.1),
                    1,
                    self.number(-9, 9, 2),
                    self.number(-9, 9, 6),
                ),
            )
            for n in range(300)
        ]
        return self.with_repeats(rows) + [("T0", "silent", "A59KC", *[None] * 11)]

    def driver_info(self):
        ages = [18, 19, 25, 26, 65, 66, -1, 200, None, 35, 45, 55, 40, 30]
        return [
            (
                user_id,
                age,
                self.number(0, 1),
                7.5,
                3,
                self.number(0, 50, 1),
                self.pick(*DATES),
            )
            for user_id, age in zip(USER_IDS, ages, strict=True)
        ]

    def fix_info(self):
        car_ids = [*TRAIN_IDS[30:], *TEST_IDS, "А00КС", "b00ка", "A02KC ", None]
        work_types = [*WORK_TYPES, "Cleaning", "tyres ", "эвакуация", "", None]
        rows = [
            (self.skewed(car_ids), self.pick("w1", "w2", "", None), self.pick(*DATES))
            + (self.pick(*work_types), self.number(-1, 10, 1), self.number(1, 9, 1))
            for _ in range(250)
        ]
        return self.with_repeats(rows) + [(None,) * 6]

    def starter_cars(self):
        return [
            self.car(f"S{n:03d}")
            + (self.number(0, 10, 2), self.pick(1e39, 5.0), None, self.number(-1, 1, 1))
            + (self.number(0, 3, 1), self.number(-5, 5, 3), self.pick(127, None))
            + (
                self.number(-128, -120),
                self.number(-5, 90, 1),
                self.pick(*CLASSES, None),
            )
            for n in range(123)
        ]

    def sources(self):
        for run, learners in [
            (7, [*LEARNERS, "CB"]),
            (1234, ["cb", *EDGE_CASE_LEARNERS[1:]]),
        ]:
            for learner in learners:
                folds = [0, 1, 2, 3, 4, 5, 12] if learner in LEARNERS else [1, 3]
                yield from ((run, learner, fold) for fold in folds)

    def predicted_cars(self):
        return [
            *self.random.sample(TRAIN_IDS, 9),
            *TEST_IDS[20:],
            *["B20KA"] * 6,
            "stray",
        ]

    def reg_predictions(self):
        rows = [
            (
                car_id,
                run,
                learner,
                fold,
                2.5 if learner == "CB" else self.number(-5, 20, 0),
            )
            for run, learner, fold in self.sources()
            for car_id in self.predicted_cars()
        ]
        return self.with_repeats(rows)

    def class_predictions(self):
        def generate_scores():
            scores = [self.number(0, 1, 1) for _ in BREAKDOWN_CLASSES]
            return self.pick(
                scores, scores, scores, [None] * 6, [0.0] * 6, [-1.0] + [None] * 5
            )

        rows = [
            (car_id, *source, self.pick(*CLASSES, "", None), *generate_scores())
            for source in self.sources()
            for car_id in self.predicted_cars()
        ]
        return self.with_repeats(rows) + [("A00KC", 2000, "cb", 1, None, *[0.5] * 6)]

    def run_logs(self):
        def format_record(
            run, fold, score="0.5", learner="cb", comment="{'a': 1,\n 'б': \"2\"}"
        ):
            return ";".join(
                map(
                    str,
                    [run, learner, fold, score, *["-1"] * 7, "[]", " ", "", comment],
                )
            )

        header = ";".join(FIELDS)
        scores = ["nan", "", "1.", ".5", "1e3", "+1", " 1", "007.250", "٣"]
        lines = [
            header,
            *[format_record(3, fold % 4, score) for fold, score in enumerate(scores)],
            "",
        ]
        lines += [
            format_record("000000041", 1, learner=""),
            format_record(10**9, 1),
            format_record(-1, 1),
            format_record(5, "x"),
        ]
        lines += [
            format_record(6, 1, comment="a;b"),
            format_record(7, 1)[:20],
            format_record(8, 1, comment="end,\n"),
        ]
        lines += [format_record(9, 2, comment="\r"), format_record(9, 2, "0.75")]
        return [("full", "\n".join(lines)), ("empty", ""), ("header", header + "\n")]

    def host_counts(self):
        def generate_users():
            return self.pick(
                None, [], [None], [self.number(0, 40) for _ in range(6)], [1, 1, 2]
            )

        hosts = ["big.test", "Big.test", "big.test ", "", "tiny.test", None]
        rows = [
            (
                n // 10,
                self.skewed(hosts),
                self.number(0, 7),
                self.number(0, 9),
                generate_users(),
            )
            for n in range(120)
        ]
        return self.with_repeats(rows) + [(99, "unlisted.test", None, None, None)]

    def tagged_sentences(self):
        words = [
            "a",
            "A",
            "École",
            "ДОМ",
            "",
            " ",
            "<pad>",
            "<UNK>",
            "～",
            "\U0001f697",
            None,
        ]

        def generate_token():
            word = self.pick(self.skewed(words), f"rare{self.random.randrange(150)}")
            return self.pick(
                *[{"word": word, "tag": self.pick("N", "n", "<pad>", None)}] * 20, None
            )

        return [
            (n * 7 - 20, [generate_token() for _ in range(self.pick(0, 1, 4, 21))])
            for n in range(70)
        ]

    def scene_images(self):
        def generate_image(path):
            channel = [self.number(-5, 300) for _ in range(4)]
            pixels = self.pick(
                [channel] * 3, [channel, [], [0]], [channel, None, []], [[1]], None
            )
            embedding = [self.random.random() for _ in range(32)]
            return (
                path,
                2,
                2,
                pixels,
                self.pick(*[embedding] * 5, None, [0.0], [None] * 32),
            )

        folders = ["Old town", "old town", "écluse", "dunes"]
        paths = [
            f"{self.pick('train', 'train', 'test')}/{self.pick(*folders)}/{n}"
            for n in range(60)
        ]
        edge_case_paths = [
            "train/x",
            "train//x",
            "/a/b",
            "a/b/c/d",
            "train/a/",
            "",
            "other/new\n/x",
        ]
        return [generate_image(path) for path in paths + edge_case_paths]

    def documents(self):
        texts = [
            "The the cat",
            "the, of\u00a0LE\u2003\u0085la\tÉTÉ\u200b \x1fx ",
            " \n",
            "",
            None,
        ]
        return [(n, text, "en", "web", 0) for n, text in enumerate(texts)]


def generate_edge_case_rows(seed: int = 5) -> dict[str, list[tuple]]:
    generator = _TableGenerator(seed)
    return {name: getattr(generator, name)() for name in SCHEMAS}
