"""Models trained on the Silver history."""
