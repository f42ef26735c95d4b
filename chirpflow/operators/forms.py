"""Submitted forms and table changes: validation, sign-ups, profile edits
and follow/unfollow batches, each applied as one job over a batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpflow.operators.common import ordered_index

USERNAME_MAX = 64
EMAIL_MAX = 120
ABOUT_MAX = 140
# One '@' with a non-empty part before it, a dot inside the part after it,
# and no white space anywhere ((?U): Unicode white space, e.g. no-break space).
EMAIL_SHAPE = r"(?U)^[^@\s]+@[^@\s]+\.[^@\s]+\z"
# Null-safe "only white space" test (Unicode white space included).
BLANK = r"(?U)^\s*$"


def blank(c: Column) -> Column:
    """Null, empty or only white space."""
    return c.isNull() | F.regexp_like(c, F.lit(BLANK))


def _reason(cond: Column, code: str) -> Column:
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(code))


def rule_reasons(forms: DataFrame) -> Column:
    """Broken-rule codes of each form, in a fixed order."""
    reg = F.col("form") == "register"
    u, e, a = F.col("username"), F.col("email"), F.col("about_me")
    p, r = F.col("password"), F.col("password_repeat")
    pw_missing = p.isNull() | (p == "")
    checks = [
        _reason(blank(u), "username_missing"),
        _reason(F.length(u) > USERNAME_MAX, "username_long"),
        _reason(F.length(a) > ABOUT_MAX, "about_long"),
        _reason(reg & blank(e), "email_missing"),
        _reason(reg & (F.length(e) > EMAIL_MAX), "email_long"),
        _reason(reg & ~blank(e) & ~F.regexp_like(e, F.lit(EMAIL_SHAPE)), "email_shape"),
        _reason(reg & pw_missing, "password_missing"),
        _reason(reg & ~pw_missing & r.isNotNull() & (r != "") & (p != r), "password_mismatch"),
    ]
    return F.array_compact(F.array(*checks))


def validate_forms(registrations: DataFrame) -> DataFrame:
    """(request_id, form, reasons, valid) per distinct request."""
    forms = registrations.dropDuplicates(["request_id"])
    return (forms.select("request_id", "form", rule_reasons(forms).alias("reasons"))
            .withColumn("valid", F.size("reasons") == 0))


def register_members(registrations: DataFrame, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted sign-ups with new ids, and refused ones with reasons.

    A sign-up is refused if a field rule fails, if its username or email
    is already a member's (exactly), or if an earlier valid sign-up in the
    batch (by submitted_at, then request_id) holds the same username or
    email. Accepted rows get ids max(member id) + 1, + 2, ... in that order.
    """
    forms = (registrations.where(F.col("form") == "register").dropDuplicates(["request_id"]))
    u, e = F.col("username"), F.col("email")
    p, r = F.col("password"), F.col("password_repeat")
    field_ok = (~blank(u) & ~blank(e) & (F.length(u) <= USERNAME_MAX)
                & (F.length(e) <= EMAIL_MAX) & F.regexp_like(e, F.lit(EMAIL_SHAPE))
                & p.isNotNull() & (p != "") & r.isNotNull() & (p == r))
    names = members.select(F.col("username").alias("username")).where(u.isNotNull()).distinct()
    mails = members.select(F.col("email").alias("email")).where(e.isNotNull()).distinct()
    checked = (forms.withColumn("field_ok", F.coalesce(field_ok, F.lit(False)))
               .join(names.withColumn("name_taken", F.lit(True)), "username", "left")
               .join(mails.withColumn("mail_taken", F.lit(True)), "email", "left")
               .withColumn("name_taken", F.coalesce("name_taken", F.lit(False)))
               .withColumn("mail_taken", F.coalesce("mail_taken", F.lit(False))))
    candidate = F.col("field_ok") & ~F.col("name_taken") & ~F.col("mail_taken")
    order = [F.col("submitted_at"), F.col("request_id")]
    # First candidate per username and per email: grouped minima joined
    # back (partial aggregation, so a much-repeated value stays cheap).
    me = F.struct(*order)
    claimed = checked.where(candidate)
    first_name = claimed.groupBy("username").agg(F.min(me).alias("_first_name"))
    first_mail = claimed.groupBy("email").agg(F.min(me).alias("_first_mail"))
    decided = (checked.join(first_name, "username", "left").join(first_mail, "email", "left")
               .withColumn("_me", me)
               .withColumn("name_dup", candidate & (F.col("_first_name") != F.col("_me")))
               .withColumn("mail_dup", candidate & (F.col("_first_mail") != F.col("_me")))
               .withColumn("accepted", candidate & ~F.col("name_dup") & ~F.col("mail_dup")))
    next_id = (members.agg(F.max("id")).first()[0] or 0) + 1
    accepted = ordered_index(
        decided.where("accepted").select("request_id", "username", "email", "submitted_at"),
        ["submitted_at", "request_id"], index_col="id", start=next_id)
    accepted = accepted.select("request_id", "id", "username", "email",
                               F.col("submitted_at").alias("last_seen"))
    reasons = F.array_compact(F.array(
        F.when(~F.col("field_ok"), F.lit("field_rules")),
        F.when(F.col("name_taken"), F.lit("username_taken")),
        F.when(F.col("mail_taken"), F.lit("email_taken")),
        F.when(F.col("name_dup"), F.lit("username_claimed_in_batch")),
        F.when(F.col("mail_dup"), F.lit("email_claimed_in_batch"))))
    refused = (decided.where(~F.col("accepted"))
               .select("request_id", "username", "email", "submitted_at", reasons.alias("reasons")))
    return accepted, refused


def edit_profiles(registrations: DataFrame, members: DataFrame) -> DataFrame:
    """New member snapshot after applying profile-edit forms.

    An edit is refused if its username is blank, too long or another
    member's current username, or if its about text is too long. Per
    member the last valid edit (submitted_at, then request_id) applies.
    """
    ids = members.select(F.col("id").alias("user_id"))
    edits = (registrations.where(F.col("form") == "edit_profile").dropDuplicates(["request_id"])
             .join(ids, "user_id", "left_semi"))
    owners = members.select(F.col("username").alias("_name"), F.col("id").alias("_owner")).where(
        F.col("_name").isNotNull())
    ok = (~blank(F.col("username")) & (F.length("username") <= USERNAME_MAX)
          & (F.coalesce(F.length("about_me"), F.lit(0)) <= ABOUT_MAX))
    valid = edits.where(ok).join(
        owners, (F.col("username") == F.col("_name")) & (F.col("_owner") != F.col("user_id")),
        "left_anti")
    last = (valid.groupBy(F.col("user_id").alias("id"))
            .agg(F.max_by(F.struct("username", "about_me", "submitted_at"),
                          F.struct("submitted_at", "request_id")).alias("_e"))
            .select("id", F.col("_e.username").alias("_new_name"),
                    F.col("_e.about_me").alias("_new_about"),
                    F.col("_e.submitted_at").alias("submitted_at"), F.lit(True).alias("_edited")))
    snap = members.join(last, "id", "left")
    edited = F.coalesce(F.col("_edited"), F.lit(False))
    return snap.select(
        "id",
        F.when(edited, F.col("_new_name")).otherwise(F.col("username")).alias("username"),
        "email",
        F.when(edited, F.col("_new_about")).otherwise(F.col("about_me")).alias("about_me"),
        F.when(edited, F.greatest("last_seen", "submitted_at")).otherwise(F.col("last_seen"))
        .alias("last_seen"))


def apply_follow_actions(followers: DataFrame, actions: DataFrame, members: DataFrame) -> DataFrame:
    """Edge snapshot after a batch of follow and unfollow requests.

    Per (follower, followed) pair only the last request (acted_at, then
    action_id) counts. A final follow adds the edge unless it is a
    self-follow or names a non-member; a final unfollow removes it.
    """
    from chirpflow.operators.social import follow_edges

    start = follow_edges(followers)
    act = (actions.dropDuplicates(["action_id"])
           .withColumn("action", F.lower(F.regexp_replace("action", r"^\s+|\s+$", "")))
           .where(F.col("action").isin("follow", "unfollow")
                  & F.col("follower_id").isNotNull() & F.col("followed_id").isNotNull()))
    last = (act.groupBy("follower_id", "followed_id")
            .agg(F.max_by("action", F.struct("acted_at", "action_id")).alias("action")))
    ids = members.select("id").distinct()
    follows = (last.where(F.col("action") == "follow")
               .where(F.col("follower_id") != F.col("followed_id"))
               .join(ids.withColumnRenamed("id", "follower_id"), "follower_id", "left_semi")
               .join(ids.withColumnRenamed("id", "followed_id"), "followed_id", "left_semi")
               .select("follower_id", "followed_id"))
    unfollows = last.where(F.col("action") == "unfollow").select("follower_id", "followed_id")
    return (start.join(unfollows, ["follower_id", "followed_id"], "left_anti")
            .unionByName(follows).distinct())
