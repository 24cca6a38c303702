from quipuflow import cli
from quipuflow.operators.language_models import TOKEN_COUNTS
from quipuflow.sources.tables import QUOTE_REQUESTS, RATE_FACTORS
from quipuflow.streaming.quotes import read_outcomes


def test_options_match_entry_point_parameters():
    embedder = "quipuflow.operators.language_models:TOKEN_COUNTS"
    command = f"build-sheet-index in out --sheet 2 --rows-per-chunk 10 --from-folder --embedder {embedder}"
    options = cli.build_parser().parse_args(command.split())
    assert (
        options.sheet,
        options.rows_per_chunk,
        options.from_folder,
        options.embedder,
    ) == (2, 10, True, TOKEN_COUNTS)


def test_stream_stops_after_processing_available_data(spark, small_dir, tmp_path):
    input_paths = QUOTE_REQUESTS.location(small_dir), RATE_FACTORS.location(small_dir)
    cli.main(["stream-quotes", *input_paths, str(tmp_path)], spark)
    assert (
        read_outcomes(spark, str(tmp_path)).count()
        == QUOTE_REQUESTS.load(spark, small_dir).distinct().count()
    )
