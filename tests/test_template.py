"""The job template runs its steps in order and never swallows an error."""

import pytest

from marketlake.plans.template import Job


class Recorder(Job):
    def __init__(self, spark, fail_at=None):
        super().__init__(spark)
        self.calls, self.fail_at = [], fail_at

    def _step(self, name, value):
        self.calls.append(name)
        if name == self.fail_at:
            raise RuntimeError(f"{name} failed")
        return value

    def read(self):
        return self._step("read", {"t": self.spark.range(3)})

    def transform(self, inputs):
        return self._step("transform", inputs["t"].selectExpr("id * 2 AS x"))

    def write(self, result):
        return self._step("write", result)


def test_steps_run_in_order(spark):
    job = Recorder(spark)
    assert sorted(r.x for r in job.run().collect()) == [0, 2, 4]
    assert job.calls == ["read", "transform", "write"]


def test_failure_propagates_and_stops_later_steps(spark):
    job = Recorder(spark, fail_at="transform")
    with pytest.raises(RuntimeError, match="transform failed"):
        job.run()
    assert job.calls == ["read", "transform"]
