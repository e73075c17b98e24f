"""Seven classifier families and hyperparameter search utilities.

Each family provides a ``fit_*(data, settings)`` function that returns one model per hyperparameter setting
and reuses as much computation across settings as the algorithm allows.
"""
