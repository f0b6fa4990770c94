"""Handwritten PII test sentences, independent of the training templates. All people and numbers are fictional."""

import re

# PII is annotated as {entity_type value}. Sentences without annotations contain no PII.
ANNOTATED_SENTENCES = """
Dear {name John}, the parcel left this morning.
Contact {name Maria Gonzalez} if anything is unclear.
The keys are with {name Peter Lindqvist} until Friday.
Last week Dr. {name Okafor} changed the dose.
Kind regards, {name Tamsin Whitlock}
{name Sarah O'Connell} wrote back within the hour.
I am {name Bartholomew Quince} and I would like a refund.
Could you ask {name Ingrid} whether the room is free?
Photographs by {name Luis Ferreira}.
According to Mrs {name Hargreaves}, nobody was home.
Hi {name Wendell}, good to hear from you.
The award went to {name Emma J. Thackeray} this year.
{name Kofi Mensah} said the bridge was closed.
My neighbor {name Hannah de Vries} has a spare ladder.
Dear Hiring Manager, please find my application attached.
Package Name: Apache Spark
We flew from New York to a meeting in Buenos Aires.
The Supreme Court meets again after the summer.
Hello World is the first program that anyone writes.
Please contact Technical Services about the printer.
She studied at Trinity College and now teaches Machine Learning.
Terms And Conditions apply.
Sherlock never lived at {address 221B Baker Street}, of course.
Send the forms to {address 4820 North Willow Avenue} by June.
They have moved to {address 7 Orchard Close}.
The office above {address 350 W. 42nd Street} is my flat.
Pick me up outside {address 18 Kingfisher Lane} at six.
Billing: {address 9021 Sunset Blvd}
There are 12 Angry Men in that film.
You can ring the night nurse on {telephone 020 7946 0321}.
Leave a message at {telephone (415) 555-0132} after five.
His new mobile: {telephone 3125550198}
If it leaks again, dial {telephone 555-0164} at once.
Questions? {telephone 646-555-0117}.
Her landline is {telephone 04 72 55 01 39} in the evenings.
It costs 212 555 0187 euros.
The video reached 4155550123 views overnight.
Your order 808-555-0142 has been shipped.
The war lasted 1939-1945 and the census counted 8 804 190 people.
The form lists {ssn 432-18-7765} as the applicant's.
Her social security no. is {ssn 287654321}, she thinks.
Employee SSN {ssn 512 44 9087} was typed in twice.
Someone used {ssn 219-57-3348} to open a loan.
The serial 318-22-9041 is stamped under the lid.
Drop a line to {mailbox r.ashby [at] fernmail [dot] net} any time.
I'm {mailbox kit_99(at)postbox.org} these days.
Complaints go to {mailbox desk at millbrook dot com}.
Look at the dot above the letter.
She paid with {account 4012.8888.8888.1881} again.
The old Visa, {account 4222222222222}, has expired.
ISBN 9780306406157 is out of print.
Wire the rent to {iban GB82 WEST 1234 5698 7654 32} each month.
Refunds are sent to {iban NL91ABNA0417164300}.
Use {iban FR14 2004 1010 0505 0001 3M02 606} from abroad.
The voucher XM24 SAVE 2025 expires tonight.
The intruder came in over {host 2001:db8:85a3::8a2e:370:7334} at night.
Block {host fe80::1ff:fe23:4567:890a} on the router.
The train leaves at 18:42:07 sharp.
The twins were born in Leeds on {birthdate 3rd March 2011}.
Birth date - {birthdate 07/24/1968}
His birthday, {birthdate October 9, 1990}, was a Tuesday.
DOB: {birthdate 1975-11-02}
The lease ends on 30.06.2026.
The second edition appeared in March 1998.
"""

_ANNOTATION_PATTERN = re.compile(r"\{(\w+) (.*?)\}")


def parse_annotated_sentences() -> dict[str, list[tuple[str, int, int]]]:
    """Map each sentence, with annotation markup removed, to its (entity_type, start, end) spans."""
    spans_by_sentence = {}
    for text in ANNOTATED_SENTENCES.strip().splitlines():
        spans = []
        while match := _ANNOTATION_PATTERN.search(text):
            spans.append((match[1], match.start(), match.start() + len(match[2])))
            text = text.replace(match[0], match[2], 1)
        spans_by_sentence[text] = spans
    return spans_by_sentence
