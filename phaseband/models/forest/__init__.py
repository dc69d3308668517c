"""Random forests with distributed training and distributed model storage.

The size of a deep forest grows with its training data. MLlib holds the whole forest in one process
and has no minimum split size. This package first aggregates rows into cells, one per combination of
bins, and draws each tree's bootstrap sample from those cells (``samples``). Every node is split by
the same histogram-based rule (``splitting``), in one of two phases:

* For the upper levels (``trunk``), Spark merges the histograms of all cell slices, level by level.
* Once a node's sample fits in a single task, Spark shuffles it to that task (``parcels``), which
  builds the remaining subtrees locally (``crowns``).

The resulting tree is the same regardless of which phase splits a node.
"""
