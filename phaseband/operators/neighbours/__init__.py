"""k-nearest-neighbour join over scaled measures and one-hot encoded categories.

One-hot encoding adds a constant penalty to the squared distance: 0 within a category, 2 between
different categories, and 1 when only one row has a category. A query's neighbours are therefore
among the nearest rows in its own category and the nearest rows overall, by the measures alone. Each
of these *search spaces* is partitioned into cells of roughly equal size (``cells``), and the join
(``join``) runs in two passes:

1. Each query probes its closest cell. The k-th distance found there bounds the search radius.
2. It then probes only the other cells whose bounding box is within that radius. Most queries need
   no further probes.

There is no cross join and neither table is broadcast. Tasks receive only the cell boundaries
(``kd``), whose number is bounded. For larger history tables, cells are split further into
subcells, whose bounding boxes are joined rather than shipped to the tasks. Both passes then select
subcells in the same way.
"""
