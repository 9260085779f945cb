"""OCSF 1.1 vocabulary used by the normalizers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLASS_SECURITY_FINDING = 2001
CLASS_DETECTION_FINDING = 2004
CLASS_ACCOUNT_CHANGE = 3001
CLASS_AUTHENTICATION = 3002
CLASS_NETWORK_ACTIVITY = 4001
CLASS_API_ACTIVITY = 6003

NETWORK_TRAFFIC_TYPE_UID = 400106

# CloudTrail event names that are sign-in or session creation (class 3002).
AWS_AUTH_EVENTS = [
    "ConsoleLogin", "CheckMfa", "SwitchRole", "AssumeRole", "AssumeRoleWithSAML",
    "AssumeRoleWithWebIdentity", "GetSessionToken", "GetFederationToken",
]

# CloudTrail IAM mutations of users, roles, groups and policies (class 3001).
AWS_ACCOUNT_CHANGE_EVENTS = [
    "CreateUser", "DeleteUser", "UpdateUser",
    "CreateLoginProfile", "DeleteLoginProfile", "UpdateLoginProfile",
    "EnableMFADevice", "DeactivateMFADevice", "ResyncMFADevice",
    "CreateAccessKey", "DeleteAccessKey", "UpdateAccessKey",
    "CreateServiceSpecificCredential", "DeleteServiceSpecificCredential",
    "CreateRole", "DeleteRole", "UpdateRole", "UpdateAssumeRolePolicy",
    "CreateInstanceProfile", "DeleteInstanceProfile",
    "AddRoleToInstanceProfile", "RemoveRoleFromInstanceProfile",
    "CreateGroup", "DeleteGroup", "UpdateGroup", "AddUserToGroup", "RemoveUserFromGroup",
    "AttachUserPolicy", "DetachUserPolicy", "AttachRolePolicy", "DetachRolePolicy",
    "AttachGroupPolicy", "DetachGroupPolicy", "PutUserPolicy", "DeleteUserPolicy",
    "PutRolePolicy", "DeleteRolePolicy", "PutGroupPolicy", "DeleteGroupPolicy",
    "CreatePolicy", "DeletePolicy", "CreatePolicyVersion", "DeletePolicyVersion",
    "CreateServiceLinkedRole", "DeleteServiceLinkedRole",
]

# Azure operation prefixes for role and elevation changes (class 3001), tested first.
AZURE_ACCOUNT_CHANGE_PREFIXES = [
    "MICROSOFT.AUTHORIZATION/ROLEASSIGNMENTS/",
    "MICROSOFT.AUTHORIZATION/ROLEDEFINITIONS/",
    "MICROSOFT.AUTHORIZATION/ELEVATEACCESS/",
]

# Azure activity-log categories that are sign-in logs (class 3002).
AZURE_SIGNIN_CATEGORIES = [
    "SignInLogs", "NonInteractiveUserSignInLogs",
    "ServicePrincipalSignInLogs", "ManagedIdentitySignInLogs",
]

# GCP methodName substrings for sign-in and token creation (class 3002).
GCP_AUTH_PATTERNS = [
    "LoginProfile", "google.login.LoginService", "google.cloud.identitytoolkit",
    "GenerateAccessToken", "GenerateIdToken", "SignJwt", "SignBlob",
]

# GCP methodName substrings for IAM changes (class 3001).
GCP_ACCOUNT_CHANGE_PATTERNS = [
    "SetIamPolicy", "google.iam.admin.v1.CreateRole", "google.iam.admin.v1.UpdateRole",
    "google.iam.admin.v1.DeleteRole", "google.iam.admin.v1.UndeleteRole",
    "CreateServiceAccount", "DeleteServiceAccount", "UpdateServiceAccount",
    "DisableServiceAccount", "EnableServiceAccount",
    "CreateServiceAccountKey", "DeleteServiceAccountKey", "UploadServiceAccountKey",
]


def category_uid(class_uid: Column) -> Column:
    """Category 3 (identity) for account change and authentication, else 6 (application)."""
    return F.when(class_uid.isin(CLASS_ACCOUNT_CHANGE, CLASS_AUTHENTICATION), F.lit(3)).otherwise(
        F.lit(6)
    )


def type_uid(class_uid: Column, activity_id: Column) -> Column:
    return (class_uid.cast("long") * 100 + activity_id.cast("long")).cast("long")


def severity_name(severity_id: Column) -> Column:
    names = ["Unknown", "Informational", "Low", "Medium", "High", "Critical", "Fatal"]
    out = F.when(severity_id.isNull(), F.lit(None).cast("string"))
    for i, n in enumerate(names):
        out = out.when(severity_id == i, F.lit(n))
    return out.otherwise(F.lit("Other"))


def any_contains(c: Column, needles: list[str]) -> Column:
    out = F.lit(False)
    for n in needles:
        out = out | c.contains(n)
    return F.coalesce(out, F.lit(False))


def any_startswith(c: Column, prefixes: list[str]) -> Column:
    out = F.lit(False)
    for p in prefixes:
        out = out | c.startswith(p)
    return F.coalesce(out, F.lit(False))
