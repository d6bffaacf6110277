"""Declared schemas of the landed tables.

Reading with a declared schema fixes column names, order and types at plan
time instead of trusting whatever a file carries, and lets a missing column
read as null rather than fail.
"""

from __future__ import annotations

_META = "struct<type:string,url:string>"

ACCOUNTS = (
    f"Id string, attributes {_META}, Name string, Type string, Industry string, "
    "BillingAddress struct<street:string,city:string,state:string,postalCode:string,country:string>, "
    "Phone string, Website string, AnnualRevenue double, NumberOfEmployees int, OwnerId string, "
    f"Owner struct<attributes:{_META},Name:string>, ParentId string, RecordTypeId string, "
    "Custom_Attributes__c string, Description string, IsDeleted boolean, CreatedDate timestamp, "
    "LastModifiedDate timestamp, SystemModstamp timestamp"
)

OPPORTUNITIES = (
    f"Id string, attributes {_META}, AccountId string, "
    f"Account struct<attributes:{_META},Name:string,Industry:string,Owner:struct<attributes:{_META},Name:string>>, "
    "Name string, StageName string, Amount double, CurrencyIsoCode string, Probability double, "
    "CloseDate date, Type string, LeadSource string, IsClosed boolean, IsWon boolean, "
    "ForecastCategoryName string, OwnerId string, RecordTypeId string, Competitors__c array<string>, "
    "Description string, IsDeleted boolean, CreatedDate timestamp, LastModifiedDate timestamp, "
    "SystemModstamp timestamp"
)

LEADS = (
    f"Id string, attributes {_META}, FirstName string, LastName string, Email string, Company string, "
    "Title string, Phone string, Status string, LeadSource string, Rating string, IsConverted boolean, "
    "ConvertedAccountId string, ConvertedDate date, OwnerId string, IsDeleted boolean, "
    "CreatedDate timestamp, LastModifiedDate timestamp, SystemModstamp timestamp"
)

CRM_USERS = (
    f"Id string, attributes {_META}, Username string, Name string, Email string, IsActive boolean, "
    "ManagerId string, Department string, CreatedDate timestamp"
)

RECORD_TYPES = (
    f"Id string, attributes {_META}, Name string, DeveloperName string, SobjectType string, "
    "IsActive boolean, Description string, CreatedDate timestamp"
)

ENTITY_DEFINITIONS = (
    "QualifiedApiName string, Label string, PluralLabel string, KeyPrefix string, "
    "NamespacePrefix string, IsCustomizable boolean, IsQueryable boolean"
)

FIELD_DEFINITIONS = (
    f"Id string, attributes {_META}, EntityDefinition struct<attributes:{_META},QualifiedApiName:string>, "
    "Label string, QualifiedApiName string, DataType string, ordinal int"
)

RECORD_PAGES = (
    "page_id bigint, query_locator string, object_name string, api_version string, page_no int, "
    "fetched_at timestamp, http_status int, body string"
)

TRACKED_KEYS = (
    "entry_id bigint, list_name string, target_object string, lookup_col string, key_value string, "
    "added_at timestamp"
)

OPPORTUNITY_ACTIVITIES = (
    "activity_id bigint, OpportunityId string, Type string, IsInbound boolean, DurationMinutes int, "
    "ActivityDate timestamp"
)

# One landed Contact or Case record inside a result page. Dates stay text
# here; callers turn the ones they need into instants.
PAGE_RECORD = (
    f"attributes {_META}, Id string, AccountId string, "
    f"Account struct<attributes:{_META},Name:string,Owner:struct<attributes:{_META},Name:string>>, "
    "FirstName string, LastName string, Email string, "
    "MailingAddress struct<city:string,postalCode:string,country:string>, HasOptedOutOfEmail boolean, "
    "CaseNumber string, Subject string, Status string, Priority string, Origin string, "
    "Description string, IsClosed boolean, ClosedDate string, OwnerId string, IsDeleted boolean, "
    "CreatedDate string, LastModifiedDate string, SystemModstamp string, Preferred_Language__c string"
)

SCHEMAS: dict[str, str] = {
    "accounts": ACCOUNTS,
    "opportunities": OPPORTUNITIES,
    "leads": LEADS,
    "crm_users": CRM_USERS,
    "record_types": RECORD_TYPES,
    "entity_definitions": ENTITY_DEFINITIONS,
    "field_definitions": FIELD_DEFINITIONS,
    "record_pages": RECORD_PAGES,
    "tracked_keys": TRACKED_KEYS,
    "opportunity_activities": OPPORTUNITY_ACTIVITIES,
}

# The object tables that hold versioned CRM records, and the object each
# one stores.
OBJECT_TABLES = {"accounts": "Account", "opportunities": "Opportunity", "leads": "Lead"}

