"""Looking at physical plans."""

import contextlib
import io


def get_query_plan(frame, mode="simple"):
    with contextlib.redirect_stdout(io.StringIO()) as printed:
        frame.explain(mode)
    return printed.getvalue().partition("== Initial Plan ==")[0]


def get_executed_plan(frame):
    """The plan that adaptive execution ends up with."""
    frame.collect()
    return get_query_plan(frame)


def count_scanned_rows(frame):
    """How many rows the file scans of a collected DataFrame have read."""

    def below(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return below(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return below(node.plan())
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        return sum(
            below(node.children().apply(index))
            for index in range(node.children().size())
        )

    return below(frame._jdf.queryExecution().executedPlan())
