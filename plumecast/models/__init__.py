"""Train, score and explain forecasting models.

Every pass over the data runs in Spark tasks and returns aggregates whose size depends only on the model. Between
passes, only the model parameters are updated and sent back to the executors.
"""
