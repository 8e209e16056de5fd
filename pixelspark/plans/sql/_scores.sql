(
    SELECT 'all' AS subset, *, $truth AS truth FROM scored_pixels WHERE NOT defects
    UNION ALL
    SELECT 'lesion', *, $truth FROM scored_pixels WHERE NOT defects AND lesion
)
