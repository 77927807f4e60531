"""Voice isolation limits Arrow batches of recordings to a few megabytes."""

from unittest import mock

import pytest

from tests.support import synthesize_voice, wav_bytes
from tests.test_short_batches import measure_max_batch_mb
from voxcohort import commands
from voxcohort.plans import isolation


def test_isolation_limits_arrow_batch_size_during_inference(spark, tmp_path):
    (tmp_path / "audio").mkdir()
    (tmp_path / "audio" / "talk.wav").write_bytes(wav_bytes(synthesize_voice(1)))
    (tmp_path / "list.txt").write_text("talk.wav")

    def raise_with_batch_size(*_args):
        raise InterruptedError(measure_max_batch_mb(spark))

    command_args = (
        [f"{tmp_path}/list.txt"],
        f"{tmp_path}/audio",
        "T1",
        "unread.onnx",
        "unread.onnx",
        f"{tmp_path}/out",
    )
    with mock.patch.object(isolation, "speech_probabilities", raise_with_batch_size):
        with pytest.raises(InterruptedError) as exc_info:
            commands.isolate_from_audio(spark, *command_args)
    assert exc_info.value.args[0] <= 5 and measure_max_batch_mb(spark) == 20
