"""CSV files, submission folders, log files and picture folders."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from foldspar.plans import blending, logs, submission_files, voting
from foldspar.plans.cleaning import import_fleet_csv
from foldspar.plans.scenes import labelled_folder_scan
from foldspar.plans.submission_merging import merge_submissions
from foldspar.runtime import settings
from foldspar.sources.csv_files import read_csv, write_csv
from foldspar.sources.run_log import FIELDS, RunLog
from foldspar.sources.submissions import SOURCE_DDL, SubmissionFolder
from foldspar.sources.tables import FLEET_TABLES, read_table
from foldspar.sources.workspace import Workspace
from tests.awkward_data import EDGE_CASE_LEARNERS, generate_edge_case_rows, write_table
from tests.helpers import assert_same_rows

REGRESSION_DDL = "car_id string, target_reg double"
LABELS_DDL = "car_id string, target_class string"


def write_files(root: Path, files: dict[str, str]) -> str:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(content, encoding="utf-8", newline="")
    return str(root)


def test_text_survives_a_csv_round_trip(spark, table, out_dir):
    texts = [
        " outer ",
        'a,"b"',
        "two\nlines",
        "cr\r",
        "crlf\r\nx",
        "\\",
        "#",
        "NaN",
        "ёж",
        None,
    ]
    write_csv(table("n int, s string", enumerate(texts)), out_dir)
    loaded = read_csv(spark, out_dir, "n int, s string")
    assert_same_rows(loaded, enumerate(texts))


def test_csv_columns_are_found_by_name_and_gaps_become_null(spark, tmp_path):
    folder = write_files(
        tmp_path, {"a.csv": 's,extra,x,n\r\n"",1,NaN,2015.0\r\nb,1,1.5,NaN\r\n'}
    )
    loaded = read_csv(spark, f"{folder}/a.csv", "n int, x double, s string")
    assert_same_rows(loaded, [(2015, None, None), (None, 1.5, "b")])


def test_bad_csv_input_fails_clearly(spark, tmp_path):
    folder = write_files(tmp_path, {"a.csv": "n\n1.5\n"})
    with pytest.raises(FileNotFoundError, match="b.csv"):
        read_csv(spark, f"{folder}/b.csv", "n int")
    with pytest.raises(ValueError, match=r"lacks the columns \['m'\]"):
        read_csv(spark, f"{folder}/a.csv", "n int, m int")
    with pytest.raises(PySparkException, match="1.5"):
        read_csv(spark, f"{folder}/a.csv", "n int").collect()


def test_imported_fleet_files_form_a_data_folder(spark, awkward_dir, tmp_path, out_dir):
    for name in FLEET_TABLES:
        write_csv(read_table(spark, awkward_dir, name), f"{tmp_path}/{name}.csv")
    assert import_fleet_csv(spark, str(tmp_path), out_dir).count() == 45
    for name in FLEET_TABLES:
        expected = read_table(spark, awkward_dir, name).replace("", None)
        assert_same_rows(read_table(spark, out_dir, name), expected)


def test_any_learner_name_survives_as_a_file_name(spark, table, out_dir):
    rows = [
        (car, -1.5, 7, name, fold)
        for name in EDGE_CASE_LEARNERS
        for car, fold in [("", 0), ("x\n", 3)]
    ]
    folder = SubmissionFolder(spark, f"{out_dir}/with space")
    folder.write(table(f"{REGRESSION_DDL}, {SOURCE_DDL}", rows), "reg")
    folder.write(
        table(LABELS_DDL, [("x", "brakes")]), "label", run=7, learner="cb", fold=1
    )
    loaded = submission_files.load_regression_submissions(spark, folder.folder.path)
    assert_same_rows(
        loaded.select("car_id", "target_reg", "run", "learner", "fold"), rows
    )


def test_writing_a_fold_again_replaces_only_that_fold(spark, table, out_dir):
    folder = SubmissionFolder(spark, out_dir)
    for fold, value in [(1, 1.0), (2, 2.0), (2, None)]:
        folder.write(
            table(REGRESSION_DDL, [("a", value)]),
            "reg",
            run=41,
            learner="cb",
            fold=fold,
        )
    assert [s.entry for s in folder.list()] == [
        f"file=cb_submit_041_{f}_reg.csv" for f in (1, 2)
    ]
    assert_same_rows(
        folder.read(folder.list(), REGRESSION_DDL).select("fold", "target_reg"),
        [(1, 1), (2, None)],
    )


def test_plain_submission_files_can_be_chosen_in_three_ways(spark, tmp_path):
    names = [
        f"cb_submit_00{run}_{fold}_reg.csv" for run in (1, 2) for fold in (1, 2, 3)
    ]
    names += ["my [best] 5%_submit_001_local_reg.csv", "notes.txt"]
    files = dict.fromkeys(names, "car_id,target_reg\na,1\n")
    folder = SubmissionFolder(spark, write_files(tmp_path, files))

    def sources(chosen):
        return sorted(
            (row.run, row.fold) for row in folder.read(chosen, REGRESSION_DDL).collect()
        )

    assert sources(folder.of_folds("reg", 1, "cb", [1, 2])) == [(1, 1), (1, 2)]
    assert sources(folder.named(names[5:7])) == [(1, 0), (2, 3)]
    assert sources(folder.of_runs("reg", {1: [1, 2], 2: [3]})) == [
        (1, 3),
        (2, 1),
        (2, 2),
    ]
    with pytest.raises(FileNotFoundError, match="'cb', 4"):
        folder.of_folds("reg", 1, "cb", range(1, 5))
    with pytest.raises(FileNotFoundError, match=r"runs \[3\]"):
        folder.of_runs("reg", {3: []})


@pytest.mark.parametrize(
    "job, learners, ddl",
    [
        (blending.mean_blend, {"mean": "target_reg"}, REGRESSION_DDL),
        (blending.weighted_blend, {"weighted": "target_reg"}, REGRESSION_DDL),
        (voting.soft_vote, {"soft": "target_class"}, LABELS_DDL),
        (
            voting.hard_vote,
            {"smallest": "target_class", "second_seen": "second_seen"},
            LABELS_DDL,
        ),
    ],
)
def test_blends_write_what_they_return(spark, awkward_dir, out_dir, job, learners, ddl):
    result = job(spark, awkward_dir, out_dir)
    folder = Workspace(spark, awkward_dir, job.__name__, out_dir).submissions
    written = folder.read(folder.list(), ddl)
    for learner, column in learners.items():
        rows = written.filter(f"learner = '{learner}'").drop("learner", "fold")
        assert_same_rows(rows, result.select("car_id", column, "run"))


def test_merges_report_their_sources_and_gaps(spark, small_dir, out_dir):
    def output(job, name, **options):
        job(spark, small_dir, out_dir, **options)
        return Workspace(spark, small_dir, job.__name__, out_dir).load(name)

    gaps = output(submission_files.merge_fold_submissions, "incomplete")
    assert_same_rows(gaps, [(42, "xb", [4, 5])])
    sources = output(
        submission_files.merge_runs_excluding_folds, "sources", runs={42: [1, 2, 5]}
    )
    assert_same_rows(sources, [(42, "cb", 3), (42, "cb", 4), (42, "xb", 3)])


def test_a_folder_of_logs_is_parsed_and_its_damage_set_aside(
    spark, small_dir, tmp_path, out_dir
):
    # Made-up log lines: a record that is broken behind a comma, and one that is cut short.
    lines = [
        ";".join(FIELDS),
        "12;cb;1;" + "0.5;" * 8 + "['a',",
        " 'b'];[];[];{}",
        "",
        "13;cb;1",
    ]
    folder = write_files(
        tmp_path / "logs", {"my scores.log": "\n".join(lines), "new.log": ""}
    )
    records = logs.run_log_scan(spark, small_dir, out_dir, log_dir=folder)
    assert_same_rows(records.select("num", "model_columns"), [(12, "['a', 'b']")])
    work = Workspace(spark, small_dir, "run_log_scan", out_dir)
    assert_same_rows(work.load("damaged_lines"), [("my scores.log", 4, "13;cb;1")])
    assert_same_rows(
        work.load("highest_numbers"), [("my scores.log", 12), ("new.log", 0)]
    )


def test_appending_the_same_runs_again_changes_nothing(spark, small_dir, out_dir):
    first = logs.run_log_append(spark, small_dir, out_dir).collect()
    assert_same_rows(logs.run_log_append(spark, small_dir, out_dir), first)
    log = Workspace(spark, small_dir, "run_log_append", out_dir).run_log
    assert log.read().count() == len(first)


def test_a_new_run_is_the_only_one_appended(spark, tmp_path):
    rows = generate_edge_case_rows()
    write_table(tmp_path, "car_train", rows["car_train"])
    write_table(tmp_path, "run_logs", [])
    for run in (41, 42):
        prediction = (rows["car_train"][0][0], run, "cb", 1, 5.0)
        write_table(tmp_path, "reg_predictions", [prediction], f"run{run}")
        returned = logs.run_log_append(spark, str(tmp_path))
    expected = [(run - 40, run, fold) for run in (41, 42) for fold in (0, 1)]
    for records in (
        returned,
        Workspace(spark, str(tmp_path), "run_log_append").run_log.read(),
    ):
        assert_same_rows(records.select("num", "run", "fold"), expected)


@pytest.mark.parametrize("value, is_split", [('"a, ""b"""', True), ('"a\nb"', False)])
def test_large_csv_files_without_quoted_line_breaks_are_split(
    spark, tmp_path, value, is_split
):
    name = "cb_submit_001_reg.csv"
    folder = write_files(tmp_path, {name: "car_id,target_reg\n" + f"{value},1\n" * 500})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        submissions = submission_files.load_regression_submissions(spark, folder)
        for rows in (read_csv(spark, f"{folder}/{name}", REGRESSION_DDL), submissions):
            assert (rows.rdd.getNumPartitions() > 1) == is_split
            assert [count for _, count in rows.groupBy("car_id").count().collect()] == [
                500
            ]


def test_submission_files_are_chosen_merged_and_blended(spark, tmp_path, out_dir):
    files = {
        f"cb_submit_001_{f}_reg.csv": f"car_id,target_reg\na,{f}\n" for f in (1, 2, 6)
    }
    for fold, label in enumerate("xyy", 1):
        files[f"cb_submit_002_{fold}.csv"] = f"car_id,target_class\na,{label}\n"
    files["lg_submit_proba_003_1.csv"] = "car_id,y,x\na,0.5,0.5\n"
    folder = write_files(tmp_path / "first", files)
    second = write_files(
        tmp_path / "second", {"rf_submit_001_reg.csv": "car_id,target_reg\na,7\n"}
    )

    def merge(**choice):
        rows = merge_submissions(spark, folder, out_dir, **choice).collect()
        return {
            (row.method, row.learner): row.target_reg or row.target_class
            for row in rows
        }

    merged = merge(errors={"cb": 1.0, "rf": 3.0}, more_folders=[second])
    assert merged == {
        ("mean", "cb"): 3,
        ("mean", "rf"): 7,
        ("weighted", "bld"): 4,
        ("hard", "cb"): "y",
        ("soft", "lg"): "x",
    }
    work = Workspace(spark, folder, "merge_submissions", out_dir)
    assert_same_rows(
        work.load("weights").select("learner", "weight"), [("cb", 0.75), ("rf", 0.25)]
    )
    written = submission_files.load_regression_submissions(spark, work.path("weighted"))
    assert_same_rows(written, [("a", 1, "bld", 0, 4.0)])
    assert merge(folds={1: [1, 2]}, excluded={2: [3]}) == {
        ("mean", "cb"): 1.5,
        ("hard", "cb"): "x",
    }
    assert merge(names=["cb_submit_001_6_reg.csv"]) == {("mean", "cb"): 6}
    for missing in (
        {"folds": {1: [3]}},
        {"excluded": {9: []}},
        {"names": ["x_submit_001.csv"]},
    ):
        with pytest.raises(FileNotFoundError):
            merge(**missing)


def test_log_records_carry_columns_and_parameters(spark, table, out_dir):
    log = RunLog(spark, out_dir)
    assert log.number_for() == 1
    scores = table(
        "num int, mdl string, fold int, scored int, rmse double", [(4, "gb", 1, 9, 0.5)]
    )
    record = log.append(
        scores, ["rmse"], "a", model_columns=["x"], params={"depth": 5}
    ).first()
    assert record.scores == {"rmse": 0.5}
    assert (record.model_columns, record.params) == (["x"], {"depth": "5"})
    assert (log.number_for("a"), log.number_for("b")) == (4, 5)


def test_a_real_folder_tree_is_listed_by_class(spark, small_dir, tmp_path, out_dir):
    paths = [
        "train/Old town/1 %.img",
        "test/dunes/2.img",
        "train/dunes/3.img",
        "train/stray.txt",
    ]
    root = write_files(tmp_path / "pictures", dict.fromkeys(paths, "x"))
    listed = labelled_folder_scan(spark, small_dir, out_dir, root=root)
    assert_same_rows(listed.select("path", "class_id"), zip(paths, [0, 1, 1]))
