"""Writers: report text, binned folders and report read-back."""
