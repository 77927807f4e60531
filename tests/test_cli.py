"""Tests for the CLI and for chaining one command's output into another."""

import pytest

from tests.support import table, tuples, synthesize_voice, wav_bytes
from voxcohort import commands
from voxcohort.cli import build_parser, main
from voxcohort.sources.store import write_results


def test_options_are_derived_from_command_signature():
    command_line = "boosted-search --table t --wave T1 --output o --targets clinical own_flag --counts 5 10 --rate 0.1"
    options = build_parser().parse_args(command_line.split())
    assert options.command is commands.boosted_search
    assert (options.targets, options.counts, options.rate, options.trees) == (
        ["clinical", "own_flag"],
        [5, 10],
        0.1,
        300,
    )
    assert (
        build_parser()
        .parse_args("manifest --folder f --output o --max-files 3".split())
        .max_files
        == 3
    )
    with pytest.raises(SystemExit):
        build_parser().parse_args("screen --table t --wave T9 --output o".split())


def test_help_lists_every_command():
    help_text = build_parser().format_help()
    assert all(
        command.__name__.replace("_", "-") in help_text for command in commands.COMMANDS
    )


def test_audit_prints_and_saves_report(spark, tmp_path, capsys):
    (tmp_path / "audio").mkdir()
    (tmp_path / "audio" / "good.wav").write_bytes(wav_bytes(synthesize_voice(0.1)))
    (tmp_path / "audio" / "empty.wav").touch()
    main(
        ["audit", "--audio", f"{tmp_path}/audio", "--output", f"{tmp_path}/out"], spark
    )
    assert "zero_bytes" in capsys.readouterr().out
    assert spark.read.csv(f"{tmp_path}/out/*", header=True).count() == 2


def test_fitted_models_score_the_cohort(spark, study_folder, tmp_path):
    cohort_path = f"{study_folder}/followup_wave.parquet"
    terms = commands.fit(
        spark, cohort_path, "T1", f"{tmp_path}/fit", targets=["t1_ysr_sad_binary"]
    )
    scores = commands.score(
        spark, f"{tmp_path}/fit/models", cohort_path, "T1", f"{tmp_path}/scores"
    )
    assert scores.count() >= terms.first().n_cases > 0


def test_best_model_is_published_from_saved_cv_results_and_scores_other_wave(
    spark, study_folder, tmp_path
):
    baseline, followup = (
        f"{study_folder}/{wave}_wave.parquet" for wave in ("baseline", "followup")
    )
    cv_results = [
        ("ysr_sip_binary", "PCA", 0.7),
        ("ysr_sip_binary", "KBest", 0.6),
        ("ysr_sip_binary", "No FS", None),
    ]
    write_results(
        table(spark, "target string, model string, f1_mean double", *cv_results),
        f"{tmp_path}/folds",
    )
    command_line = f"publish-winners --results {tmp_path}/folds --csv --grid even --table {baseline} --wave baseline"
    main([*command_line.split(), "--output", f"{tmp_path}/winners"], spark)
    scores = commands.score(
        spark, f"{tmp_path}/winners/models", baseline, "baseline", f"{tmp_path}/own"
    )
    assert tuples(scores.select("target", "model").distinct()) == [
        ("ysr_sip_binary", "PCA")
    ]

    model_options = {"targets": ["ysr_sip_binary"], "grid": "even", "models": ["PCA"]}
    commands.store_models(
        spark,
        baseline,
        "baseline",
        f"{tmp_path}/both",
        shared_with=followup,
        **model_options,
    )
    assert (
        commands.score(
            spark, f"{tmp_path}/both/models", followup, "T1", f"{tmp_path}/next"
        ).count()
        > 300
    )


def test_unknown_report_raises_error_listing_valid_names(spark, study_folder):
    with pytest.raises(ValueError, match="screen_features"):
        commands.report(spark, "no_such_report", study_folder)
