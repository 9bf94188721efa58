"""Job tables go under the session's shared checkpoint folder."""

from __future__ import annotations

from fareline.plans.workspace import Workspace
from fareline.session import shared_root


def test_workspace_lives_under_the_checkpoint_folder(spark):
    root = shared_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    ws = Workspace.create(spark, "where")
    assert ws.folder.startswith(root.rstrip("/") + "/where-")
    assert ws.table("t").startswith("where_")
    other = Workspace.create(spark, "where")
    assert other.folder != ws.folder and other.database != ws.database
