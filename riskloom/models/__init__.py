"""Training, tuning, persistence and inspection of classifiers, built on MLlib."""
