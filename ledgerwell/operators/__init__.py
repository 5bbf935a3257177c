"""Account-analytics and measurement-cleaning operators (``DataFrame -> DataFrame``)."""
