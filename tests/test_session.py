"""Session helpers: the shared checkpoint folder comes from the session; job settings apply."""

from vigilo.session import REQUIRED_CONF, apply_job_settings, checkpoint_dir


def test_checkpoint_dir_comes_from_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_dir(spark) == configured


def test_job_settings_apply(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    apply_job_settings(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold") == \
        REQUIRED_CONF["spark.sql.optimizer.windowGroupLimitThreshold"]
