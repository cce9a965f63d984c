SELECT * EXCLUDE (is_kept, filled_price) FROM marked WHERE is_kept
