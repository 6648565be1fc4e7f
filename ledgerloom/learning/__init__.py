"""Machine learning models trained with Spark. Model size does not grow with data volume."""
