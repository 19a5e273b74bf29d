"""Graph jobs on movies linked by near-duplicate titles or shared voters."""
