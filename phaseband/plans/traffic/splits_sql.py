"""DuckDB reference SQL for the unshuffled ``splits`` queries."""

TAIL_SPLIT = """
SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS sample_index,
       if(sample_index < 4 * count(*) OVER () // 5, 'train', 'validation') AS split
FROM traffic
"""

CONTIGUOUS_FOLDS = (
    "SELECT row_id, (ntile(3) OVER (ORDER BY row_id) - 1)::INT AS fold FROM traffic"
)
