"""Pit-stop classifier and lap-time regressor built on Spark MLlib."""
