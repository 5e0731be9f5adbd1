"""Training text, dataset splits, templated daily reports and report scoring."""
