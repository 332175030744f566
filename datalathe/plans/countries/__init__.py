"""Country indicator jobs: priority scoring, tier classification and segmentation."""
